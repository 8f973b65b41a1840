"""Filesystem operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The `sizeInBytes` that Spark reports for a source with no size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(text: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def from_uri(uri: str) -> str:
    """Convert a `_metadata.file_path` URI to a glob-escaped path for a Spark reader."""
    return escape_glob(unquote(uri))


def absolute(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def input_bytes(rows: DataFrame, once: bool = False) -> int | None:
    """Return the total stored size of the sources `rows` reads, or None if any size is unknown.

    With `once`, a source that is scanned several times is counted only once.
    """
    java_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [java_leaves.apply(i) for i in range(java_leaves.size())]
    if once:
        leaves = {leaf.semanticHash(): leaf for leaf in leaves}.values()
    total_bytes = sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves)
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of `schema`, used for missing directories."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
