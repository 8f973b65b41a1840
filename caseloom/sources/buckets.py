"""Read and write bucketed Parquet, so large tables can be joined on their key without a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseloom.session import shuffle_tasks
from caseloom.sources.files import absolute
from caseloom.sources.scratch import COMPRESSION_OPTIONS

BUCKET_BYTES_SETTING = "spark.caseloom.table.bucketBytes"
_BUCKET_BYTES = 256 * 1024 * 1024
_MAX_BUCKETS = 65_536


def bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the bucket count for a table size, rounded up to a power of two so it rarely changes.

    Return 0 (no bucketing) if there would be only one bucket, or fewer buckets than shuffle
    partitions. Such a table is cheap to shuffle, and Spark would shuffle it anyway.
    """
    target_buckets = math.ceil(
        table_bytes / int(spark.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)))
    )
    num_buckets = min(1 << max(target_buckets - 1, 0).bit_length(), _MAX_BUCKETS)
    return num_buckets if num_buckets >= max(2, shuffle_tasks(spark)) else 0


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    location = absolute(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.write.options(**COMPRESSION_OPTIONS)
            .bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=location)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    location = absolute(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"caseloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
