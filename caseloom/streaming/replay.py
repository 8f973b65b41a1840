"""Replay a stored collection through a streaming job to backfill its table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseloom.session import (
    STATE_SETTINGS,
    run_concurrently,
    clone_session,
    shuffle_tasks,
)
from caseloom.sources.collections import Source
from caseloom.sources.files import input_bytes
from caseloom.sources.scratch import scratch_folder

BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_BYTES_PER_STATE_PARTITION = 8 * 1024 * 1024


def replay(source: Source, collection: str, batches: int = BATCHES) -> DataFrame:
    """Stream a collection in about `batches` micro-batches, or more if it is very large.

    The file source reads whole files. A collection stored in enough Parquet files is read in place;
    any other is first split into files in the shared scratch folder, which needs no shuffle.
    """
    spark, df = source.spark, source.read(collection)
    folder = source.path(collection)
    file_count = len(df.inputFiles())
    if source.file_format != "parquet" or file_count < max(batches, 2):
        folder = scratch_folder(spark, "replay")
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % batches
        )
        batched_df.write.parquet(folder, partitionBy="delivery")
        file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    files_per_batch = min(max(1, math.ceil(file_count / batches)), _MAX_FILES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query over all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    source: Source, collections: Sequence[str], job: Callable[..., DataStreamWriter]
) -> None:
    """Replay the collections in full through `job`, which takes one stream per collection.

    Adaptive query execution cannot coalesce state partitions, and each one writes files in every
    batch, so the partition count is limited by input size and cluster cores. The backfill runs in a
    separate session, using the RocksDB state store unless the caller configured another.
    """
    spark = clone_session(source.spark, STATE_SETTINGS)
    total_bytes = sum(input_bytes(source.read(name)) for name in collections)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_STATE_PARTITION
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", min(target_partitions, shuffle_tasks(spark))
    )
    backfill_source = replace(source, spark=spark)
    run_available_now(
        job(
            *run_concurrently(
                spark, [partial(replay, backfill_source, name) for name in collections]
            )
        )
    )
