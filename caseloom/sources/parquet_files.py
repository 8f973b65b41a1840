"""Write staged Parquet files with a per-file row limit and read them with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caseloom.sources import files

ROWS_PER_FILE = 50_000

# Provenance columns. Sorting by them orders rows by file name, then by position in the file.
FILE_ORDER = ("source_file", "source_row")
_PROVENANCE_FIELDS = [
    StructField("source_file", StringType()),
    StructField("source_row", LongType()),
]


def write_parquet(
    df: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Overwrite `folder` with files of at most `rows_per_file` rows, even if `df` is empty.

    With `partition_by`, only the partitions present in `df` are overwritten.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(folder, compression=compression)


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType, prefix: str = ""
) -> DataFrame:
    """Read the files matching `<prefix>*.parquet` and add the `FILE_ORDER` columns.

    A missing or empty directory yields no rows. Columns missing from a file are null.
    """
    if not files.exists(spark, folder):
        return empty_scan(spark, schema)
    reader = spark.read.schema(schema).option("pathGlobFilter", name_pattern(prefix))
    return with_provenance(reader.parquet(folder)).select(*schema.names, *FILE_ORDER)


def count_by_file(df: DataFrame) -> DataFrame:
    """Return the row count of each `source_file` as `submitted`."""
    return df.groupBy("source_file").agg(F.count("*").alias("submitted"))


def name_pattern(prefix: str) -> str:
    return f"{files.escape_glob(prefix)}*.parquet"


def with_provenance(scan_df: DataFrame) -> DataFrame:
    """Add the `FILE_ORDER` columns to a file scan."""
    return scan_df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "source_row": F.col("_metadata.row_index"),
        }
    )


def empty_scan(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the same columns as a `read_parquet` result."""
    return files.empty_dataframe(spark, StructType([*schema, *_PROVENANCE_FIELDS]))
