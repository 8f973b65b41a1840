"""Profiling of raw documents, independent of their collection's declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import iso_timestamp
from caseloom.functions.documents import get_top_level_fields, get_json_string
from caseloom.operators.clean import AUDIT_TIMESTAMP_MARKER
from caseloom.operators.documents import extract_field_map, parse_documents
from caseloom.operators.sequences import with_group_totals
from caseloom.sources.collections import Source


def extract_audit_timestamps(
    raw_documents: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per raw record and audit timestamp, detected by name or listed in `names`."""
    fields = parse_documents(raw_documents).select(
        "seq",
        "coleccion",
        F.explode(get_top_level_fields(F.col("parsed"))).alias("campo", "value"),
    )
    name, value = F.col("campo"), F.col("value")
    is_audit_field = (
        F.lower(name).contains(AUDIT_TIMESTAMP_MARKER)
        if names is None
        else name.isin(list(names))
    )
    timestamps = (
        fields.filter(is_audit_field)
        .withColumn("value", get_json_string(value))
        .distinct()
    )
    return timestamps.select(
        "seq", "coleccion", "campo", iso_timestamp(value).alias("instante")
    )


def profile_fields(raw_documents: DataFrame) -> DataFrame:
    """Count documents per collection, field and value type, with the first and last run dates.

    Documents are reduced to field names and types before deduplication, so no values are shuffled.
    """

    def infer_field_schema(entry: Column) -> Column:
        json_type = entry["value"]["kind"]
        text = entry["value"]["valor"]
        is_object_id = (json_type == "object") & (
            F.json_object_keys(text) == F.array(F.lit("$oid"))
        )
        numeric_type = F.when(text.rlike(r"\A-?[0-9]+\z"), "integer").otherwise(
            "decimal"
        )
        inferred_type = (
            F.when(is_object_id, "object_id")
            .when(json_type == "number", numeric_type)
            .otherwise(json_type)
        )
        return F.struct(entry["key"].alias("campo"), inferred_type.alias("kind"))

    schema_col = F.transform(
        F.map_entries(extract_field_map()), infer_field_schema
    ).alias("shape")
    valid_documents = parse_documents(raw_documents).filter(F.col("parsed").isNotNull())
    schemas = valid_documents.select(
        "seq", "coleccion", "corrida", schema_col
    ).distinct()
    # Append one null field per document so the same aggregation yields the total document count.
    fields = F.inline(F.concat("shape", F.array(F.lit(None))))
    counts = (
        schemas.select("coleccion", "corrida", fields)
        .groupBy("coleccion", "campo", "kind")
        .agg(
            F.count("*").alias("doc_count"),
            F.min("corrida").alias("first_night"),
            F.max("corrida").alias("last_night"),
        )
    )
    document_count = F.when(F.col("kind").isNull(), F.col("doc_count"))
    counts = with_group_totals(
        counts, ["coleccion"], ["campo", "kind"], documents=document_count
    )
    share = (F.col("doc_count") / F.col("documents")).alias("share")
    return counts.filter(F.col("kind").isNotNull()).select(
        "coleccion", "campo", "kind", "doc_count", share, "first_night", "last_night"
    )


def coerce_audit_timestamps(
    spark: SparkSession, source_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Parse createdAt, updatedAt and similar audit fields of raw documents as UTC timestamps."""
    return extract_audit_timestamps(Source(spark, source_dir).read("relecturas"), names)


def document_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fields and value types in each collection to detect source schema drift early."""
    return profile_fields(Source(spark, source_dir).read("relecturas"))
