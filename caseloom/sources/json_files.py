"""Read and write JSON snapshots and JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.functions.documents import decode_field
from caseloom.functions.json_text import parse_array_items
from caseloom.operators.documents import parse_documents
from caseloom.sources import files

_ARRAY_START_PATTERN = r"\A\s*\["


def write_json_lines(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Overwrite `folder` with UTF-8 JSON Lines, preserving nulls and microsecond precision.

    JSON Lines is used because a single JSON array cannot be written or read in parallel.
    """
    df.write.mode("overwrite").partitionBy(*filter(None, [partition_by])).options(
        ignoreNullFields=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).json(folder, encoding="UTF-8")


def take_snapshot(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a collection's JSON snapshot and return the documents read back from it."""
    write_json_lines(df, folder, partition_by)
    return _reader(df.sparkSession, df.schema).json(folder)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read snapshot files, each containing either JSON Lines or a single JSON array.

    A corrupt snapshot fails the read, because a table must not be overwritten with partial data.
    """
    array_uris = _find_array_files(spark, path)
    lines_df = _reader(spark, schema).json(path)
    if not array_uris:
        return lines_df
    lines_df = lines_df.filter(~F.col("_metadata.file_path").isin(array_uris))
    arrays_df = _reader(spark, schema).json(
        [files.from_uri(uri) for uri in array_uris], multiLine=True
    )
    return lines_df.unionByName(arrays_df)


def read_raw_documents(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read each document's raw text (`doc`) and `source_file` from JSON Lines or array files.

    Blank lines are skipped and malformed lines are passed through unchanged. A malformed array
    fails the read, because the number of lost documents cannot be determined.
    """
    source_file = F.col("_metadata.file_path").alias("source_file")
    text = F.col("value")
    array_uris = _find_array_files(spark, path, **options)
    lines_df = (
        spark.read.options(**options)
        .text(path)
        .select(source_file, text)
        .filter(text.rlike(r"\S"))
    )
    single_line_items = F.when(
        text.rlike(_ARRAY_START_PATTERN), parse_array_items(text)
    )
    items_df = lines_df.withColumn(
        "value", F.coalesce(single_line_items, F.array(text))
    )
    if array_uris:
        arrays_df = spark.read.text(
            [files.from_uri(uri) for uri in array_uris], wholetext=True
        )
        parse_error = F.raise_error(
            F.concat(F.lit("Damaged JSON array in "), source_file)
        )
        arrays_df = arrays_df.select(
            source_file, F.coalesce(parse_array_items(text), parse_error)
        )
        items_df = items_df.filter(~F.col("source_file").isin(array_uris)).union(
            arrays_df
        )
    return items_df.select("source_file", F.explode(text).alias("doc"))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each line with `schema`; a line that is not one JSON object yields an all-null row."""
    parsed_df = parse_documents(spark.read.text(path), "value")
    return parsed_df.select([decode_field(F.col("parsed"), field) for field in schema])


def _reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).option("mode", "FAILFAST")


def _find_array_files(spark: SparkSession, path: str, **options: str) -> list[str]:
    """Return the URIs of files whose first line opens a JSON array without closing it.

    Only the first split of each file is read. Collecting the URIs is safe because they are a
    subset of the file listing that Spark already holds in memory for any scan.
    """
    line = F.col("value")
    lines_df = spark.read.options(**options).text(path)
    lines_df = lines_df.filter(
        (F.col("_metadata.file_block_start") == 0) & line.rlike(r"\S")
    )
    is_unclosed = line.rlike(_ARRAY_START_PATTERN) & parse_array_items(line).isNull()
    files_df = lines_df.groupBy("_metadata.file_path").agg(
        F.first(is_unclosed).alias("unclosed")
    )
    return [uri for uri, _ in files_df.filter("unclosed").collect()]
