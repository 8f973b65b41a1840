"""Load externally staged Parquet files that may have different schemas or be corrupt.

Spark's reader options do not cover this. `mergeSchema` fails when a column is an integer in one
file and a double in another, and `ignoreCorruptFiles` then silently drops the valid file. Instead,
Spark lists the files and assigns them to tasks by size, and each task converts its files column by
column. The file listing and load report are DataFrames, so they scale to any number of files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from caseloom.functions.dates import iso_timestamp
from caseloom.functions.text import MISSING_MARKERS
from caseloom.model.schemas import LONG, STAMP, TEXT, record
from caseloom.operators.skew import broadcast_if_small
from caseloom.sources import files, parquet_files
from caseloom.sources.arrow_files import (
    count_rows,
    is_reachable,
    open_files,
    read_columns,
)
from caseloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_REPORT_SCHEMA = record(source_file=TEXT, submitted=LONG)
_MAX_NAMES_SHOWN = 20


@dataclass(frozen=True)
class FileLoad:
    """The loaded rows with their `FILE_ORDER` columns, and a `report` with one row per
    `source_file`, where `submitted` is the file's row count, or null if it was skipped.
    """

    ordered_rows: DataFrame
    report: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.ordered_rows.drop(*parquet_files.FILE_ORDER)

    @property
    def skipped(self) -> DataFrame:
        return self.report.where(F.col("submitted").isNull()).select("source_file")

    @property
    def total(self) -> int:
        return self.report.agg(F.sum("submitted")).first()[0] or 0


def load_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    prefix: str = "",
    skip_bad: bool = False,
) -> FileLoad:
    """Load every `<prefix>*.parquet` file in `folder` and conform it to `schema`.

    Missing columns are null, extra columns are dropped, and values are cast to the target type or
    set to null if the cast fails. A corrupt file fails the load unless `skip_bad` is set, in which
    case every page is validated first and corrupt files are skipped entirely and reported.
    """
    if not files.exists(spark, folder):
        return FileLoad(
            parquet_files.empty_scan(spark, schema),
            files.empty_dataframe(spark, _REPORT_SCHEMA),
        )
    options = {
        "pathGlobFilter": parquet_files.name_pattern(prefix),
        "recursiveFileLookup": True,
    }
    files_df = spark.read.load(folder, "binaryFile", **options)
    listing_df = _listing(files_df)
    report_df = _with_empty_files(
        _inspect(listing_df, schema.names if skip_bad else []), files_df
    )

    skipped_df = report_df.where(F.col("submitted").isNull()).select("source_file")
    if names := [
        name for (name,) in skipped_df.orderBy("source_file").take(_MAX_NAMES_SHOWN)
    ]:
        if not skip_bad:
            raise OSError(f"Unreadable Parquet files, among them {', '.join(names)}")
        log.warning("Skipped unreadable files, among them %s", ", ".join(names))
        listing_df = listing_df.join(
            broadcast_if_small(skipped_df), "source_file", "left_anti"
        )
    return FileLoad(_read(listing_df, schema), report_df)


def _listing(files_df: DataFrame) -> DataFrame:
    """Return each file's path and `uri`, plus its `content` if only Spark can access the storage.
    In that case, files are loaded into memory one at a time and cannot exceed 2 GB."""
    uri = F.col("_metadata.file_path").alias("uri")
    reachable = all(is_reachable(row.uri) for row in files_df.select(uri).take(1))
    return files_df.select(
        F.col("path").alias("source_file"), uri, *[] if reachable else ["content"]
    )


def _inspect(listing_df: DataFrame, columns_to_validate: list[str]) -> DataFrame:
    def count_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, stream in open_files(batches):
            row_count = pa.array([count_rows(stream, columns_to_validate)], pa.int64())
            yield pa.record_batch({"source_file": [path], "submitted": row_count})

    return materialize(
        listing_df.mapInArrow(count_file_rows, _REPORT_SCHEMA), "file-report"
    )


def _with_empty_files(report_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add zero-byte files to the report from Spark's file listing, since scans skip them."""
    if len(files_df._jdf.inputFiles()) == report_df.count():
        return report_df
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()]
    paths_df = files_df.sparkSession.createDataFrame(pa.table({"source_file": paths}))
    return materialize(paths_df.join(report_df, "source_file", "left"), "file-report")


def _read(listing_df: DataFrame, schema: StructType) -> DataFrame:
    arrow_schema = to_arrow_schema(schema.toNullable())
    batch_schema = record(source_file=TEXT, source_row=LONG)
    columns = []
    for index, field in enumerate(schema.toNullable()):
        batch_schema.add(f"value_{index}", field.dataType).add(f"text_{index}", TEXT)
        value = F.col(f"value_{index}")
        text = F.col(f"text_{index}")
        if isinstance(field.dataType, AtomicType):
            text = F.when(~text.isin(*MISSING_MARKERS), text)
            parsed = (
                iso_timestamp(text)
                if field.dataType == STAMP
                else text.try_cast(field.dataType)
            )
            value = F.coalesce(value, parsed)
        columns.append(value.alias(field.name))
    names = batch_schema.names

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, stream in open_files(batches):
            offset = 0
            for arrays in read_columns(stream, arrow_schema):
                row_indices = np.arange(offset, offset := offset + len(arrays[0]))
                yield pa.record_batch(
                    [pa.repeat(path, len(row_indices)), row_indices, *arrays],
                    names=names,
                )

    return listing_df.mapInArrow(read_files, batch_schema).select(
        *columns, *parquet_files.FILE_ORDER
    )
