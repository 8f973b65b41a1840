"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from caseloom.sources.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet options for data that is mostly hexadecimal IDs, which Snappy compresses poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Each application gets one subdirectory, which can be cleaned up after it ends. The checkpoint
    directory may be unset only in local mode, where a temporary directory is used instead.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{_local_folder().name}"
    app_folder = f"caseloom-{spark.sparkContext.applicationId}"
    return join_path(root, app_folder, f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` to scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike caching, it also lets
    downstream steps prune columns and use the actual data size when choosing a join strategy.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="caseloom-", ignore_cleanup_errors=True)
