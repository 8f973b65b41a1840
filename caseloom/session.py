"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Keep streaming state in RocksDB so it can exceed the heap, and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance tuning only. Results are the same on any session, in any time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small queries, so enlarge the codegen cache and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    **STATE_SETTINGS,
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("caseloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with a copy of `spark`'s config that can change without affecting other jobs.

    `defaults` apply only to settings the caller has not set.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return `df` in a separate session that deletes shuffle files as soon as each job finishes.

    Spark otherwise keeps them until garbage collection triggers cleanup. When each step
    materializes its result, they are never needed again, even if an executor is lost.
    """
    spark = df.sparkSession
    view_name = f"caseloom_{uuid.uuid4().hex}"
    session = clone_session(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that small jobs share the cluster.

    Results are returned in input order. Exceptions are raised only after all jobs have finished,
    so no writes are in progress when the caller handles the failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
