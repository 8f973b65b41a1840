"""Helpers for reading corpus tables and joining small metadata tables to large documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseloom.sources.files import join_path
from caseloom.sources.scratch import materialize

# Tables with at most this many values in total are broadcast to avoid shuffling the documents.
BROADCAST_VALUES_SETTING = "spark.caseloom.llm.broadcastValues"
_BROADCAST_VALUES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return true for the 20% of `doc_id`s that are held out for model evaluation."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % 5 == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `max_rows` ids, sampled by hash.

    Null labels are dropped, and conflicting labels for an id resolve to true.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def materialize_for_join(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame of numbers and numeric arrays, and broadcast it if it is small."""
    return broadcast_if_small(materialize(df, purpose))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its value count is within the limit.

    Values are counted because size on disk is a poor estimate of size in memory. Larger DataFrames
    fall back to a shuffle join, with the same result.
    """
    values_per_row = F.lit(len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            values_per_row += F.coalesce(F.array_size(field.name), F.lit(0))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_VALUES_SETTING, str(_BROADCAST_VALUES))
    )
    return (
        F.broadcast(df)
        if (df.agg(F.sum(values_per_row)).first()[0] or 0) <= limit
        else df
    )


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id`; rows with a null id are always kept."""
    rejected_ids = materialize_for_join(
        rejected.select("doc_id").distinct(), "rejected"
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
