"""Reports that pivot and profile the free-form attributes of requests and entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.lookup import look_up
from caseloom.operators.reshape import Attribute, pivot_attributes
from caseloom.operators.skew import reusable, salted_join
from caseloom.plans.attributes import unnest_attributes
from caseloom.sources.collections import Source

LATEST_ATTRIBUTES = {
    "expediente": Attribute("Expediente", "detalle"),
    "oficio": Attribute("Oficio", "detalle"),
    "observacion": Attribute("Observación", "detalle"),
    "audiencia": Attribute("Audiencia", "fecha"),
    "turno": Attribute("Turno asignado", "fecha"),
}


def pivot_latest(
    requests: DataFrame,
    entries: DataFrame,
    attribute_types: DataFrame,
    attributes: Mapping[str, Attribute] = LATEST_ATTRIBUTES,
) -> DataFrame:
    """Return one row per request with its latest non-empty attribute values and element count.

    Elements are ordered with the request's own first, then its entries' by date, nulls first.
    """
    request_attrs = unnest_attributes(requests, ["_id"], pad_empty=True).withColumn(
        "own", F.lit(True)
    )
    entry_key = F.struct("fecha", "_id").alias("entry")
    entry_attrs = unnest_attributes(
        entries, [F.col("peticion").alias("_id"), entry_key]
    )
    elements = request_attrs.unionByName(entry_attrs, allowMissingColumns=True)
    elements = look_up(
        elements, "tipometadato_id", attribute_types, {"type_name": "nombre"}
    )
    pivot_exprs = pivot_attributes(
        "type_name", attributes, latest_by=F.struct("entry", "ordinal")
    )
    return (
        elements.withColumn("detalle", F.nullif("detalle", F.lit("")))
        .groupBy("_id")
        .agg(
            *pivot_exprs,
            F.count("ordinal").alias("elements"),
            F.bool_or("own").alias("is_request"),
        )
        .filter("is_request")
        .drop("is_request")
    )


def dominant_values(entries: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return values that make up at least `min_share` of their attribute type, with exact counts.

    Partial aggregation combines frequent values before the shuffle, so exact counting costs no
    more than the second pass a sketch would need.
    """
    values = unnest_attributes(entries, [], ["tipometadato_id", "detalle"]).drop(
        "ordinal"
    )
    values = values.filter(not_null(*values.columns))
    counts = (
        values.groupBy(values.columns).count().toDF("tipo", "detalle", "occurrences")
    )
    counts = reusable(counts, "value-counts")
    totals = counts.groupBy("tipo").agg(F.sum("occurrences").alias("type_total"))
    totals = reusable(totals, "type-totals")
    share = F.col("occurrences") / F.col("type_total")
    return salted_join(counts, totals, "tipo").filter(share >= min_share)


def latest_request_attributes(
    spark: SparkSession,
    source_dir: str,
    attributes: Mapping[str, Attribute] = LATEST_ATTRIBUTES,
) -> DataFrame:
    """Report each request's latest file number, official letter, remark, hearing and appointment."""
    read = Source(spark, source_dir).read
    return pivot_latest(
        read("peticions"), read("avances"), read("tipometadatos"), attributes
    )


def frequent_metadata_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report frequent values per attribute type, for dashboard filters and data cleaning."""
    return dominant_values(Source(spark, source_dir).read("avances"))
