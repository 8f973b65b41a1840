"""Benefits mart: the benefits in each request, with their results and decision record details.

A benefit is an attribute on any of the request's progress entries. Its result is another
attribute, on any entry, whose type is named after the benefit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.marts.activity import activity_from_documents, filter_by_attribute_type
from caseloom.model import vocabulary as names
from caseloom.model.dimensions import Dimensions
from caseloom.model.entities import PROGRESS, REQUESTS
from caseloom.operators.merge import upsert
from caseloom.operators.reshape import Attribute, pivot_attributes
from caseloom.operators.skew import broadcast_if_small, reusable, salted_join
from caseloom.plans.nightly import decode_entity_documents
from caseloom.plans.requests import with_area
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

TABLE = "beneficios_af"

RECORD_DETAILS = {
    "fecha_acta": Attribute(names.RECORD_DATE_TYPE, "fecha"),
    "fecha_spb": Attribute(names.DISPATCH_DATE_TYPE, "fecha"),
    "numero_acta": Attribute(names.RECORD_NUMBER_TYPE, "detalle"),
}
_OUTCOME = ("tipo_resultado", "resultado", *RECORD_DETAILS)


def is_benefit() -> Column:
    return F.col("type_name") == names.BENEFIT_TYPE


def is_result() -> Column:
    return F.col("type_name").startswith(names.RESULT_PREFIX)


def _is_detail() -> Column:
    return F.col("type_name").isin(
        [detail.type_name for detail in RECORD_DETAILS.values()]
    )


def result_type(benefit: Column) -> Column:
    """Return the name of the attribute type that holds a benefit's result."""
    return F.concat(
        F.lit(names.RESULT_PREFIX), F.coalesce(benefit, F.lit(names.UNNAMED_BENEFIT))
    )


def filter_benefit_requests(
    requests: DataFrame, parent_areas: Sequence[str]
) -> DataFrame:
    """Return the `solicitud_id` of every request whose `parent_area` handles benefits."""
    benefit_requests = requests.filter(F.col("parent_area").isin(list(parent_areas)))
    return benefit_requests.select(F.col("_id").alias("solicitud_id"))


def filter_benefit_attributes(activity: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the benefit, result and record detail attributes, with `type_name` added."""
    return filter_by_attribute_type(
        activity, dimensions, is_benefit() | is_result() | _is_detail()
    )


def build_benefits(
    requests: DataFrame,
    activity: DataFrame,
    dimensions: Dimensions,
    parent_areas: Sequence[str] = names.BENEFIT_PARENT_AREAS,
) -> DataFrame:
    """Build the mart from requests that already have a `parent_area` label."""
    benefit_requests = filter_benefit_requests(requests, parent_areas)
    return _match_outcomes(
        benefit_requests, filter_benefit_attributes(activity, dimensions)
    )


def _match_outcomes(request_ids: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return one row per request and distinct benefit, with the max result and record details.

    Attributes are scanned once and aggregated to one row per request, type and benefit.
    Benefits are then equi-joined to results on the result type name, which avoids a Cartesian
    product of entries for requests that have many.
    """
    type_name = F.col("type_name")
    benefit = F.when(is_benefit(), F.col("detalle")).alias("pedido")
    facts = attributes.groupBy("solicitud_id", "type_name", benefit).agg(
        F.max("detalle").alias("detalle"), F.max("fecha").alias("fecha")
    )
    facts = materialize(facts, "benefit-facts")

    benefits = facts.filter(is_benefit()).select(
        "solicitud_id",
        type_name.alias("tipo_de_pedido"),
        "pedido",
        result_type(F.col("pedido")).alias("type_name"),
    )
    results = facts.filter(is_result()).select(
        "solicitud_id",
        "type_name",
        type_name.alias("tipo_resultado"),
        F.col("detalle").alias("resultado"),
    )
    details = facts.filter(_is_detail()).groupBy("solicitud_id")
    details = details.agg(*pivot_attributes("type_name", RECORD_DETAILS))
    return (
        salted_join(
            benefits, request_ids.join(details, "solicitud_id", "left"), "solicitud_id"
        )
        .join(results, ["solicitud_id", "type_name"], "left")
        .select("solicitud_id", "tipo_de_pedido", "pedido", *_OUTCOME)
    )


def build_benefits_from_source(
    source: Source, parent_areas: Sequence[str] = names.BENEFIT_PARENT_AREAS
) -> DataFrame:
    """Build the mart directly from source documents, without loading warehouse tables."""
    requests = with_area(source.rows(REQUESTS), source.dimension)
    activity = activity_from_documents(source.read("avances"))
    return build_benefits(requests, activity, source.dimension, parent_areas)


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two snapshots of the mart."""

    def to_key_value(snapshot: DataFrame, side: str) -> DataFrame:
        key = F.struct("solicitud_id", "pedido").alias("key")
        return snapshot.select(key, F.struct(*_OUTCOME).alias(side))

    old, new = F.col("before"), F.col("after")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        to_key_value(before, "before")
        .join(to_key_value(after, "after"), "key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "key.*",
            change_kind.alias("change_kind"),
            "after.*",
            old["resultado"].alias("previous_resultado"),
        )
    )


def benefits_mart(
    spark: SparkSession,
    source_dir: str,
    parent_areas: Sequence[str] = names.BENEFIT_PARENT_AREAS,
) -> DataFrame:
    """Rebuild the table of requested benefits with their outcome and record details."""
    mart = build_benefits_from_source(Source(spark, source_dir), parent_areas)
    return Warehouse.scratch(spark).table(TABLE).replace(mart)


def benefits_mart_changes(
    spark: SparkSession,
    source_dir: str,
    parent_areas: Sequence[str] = names.BENEFIT_PARENT_AREAS,
) -> DataFrame:
    """Return the changes that nightly updates make to the mart, for consumers that replicate it.

    The latest extract of a document fully replaces it. Entries are scanned once for both snapshots,
    and only their few benefit attributes are joined to the re-extracted entries.
    """
    source = Source(spark, source_dir)
    raw_updates = source.read("relecturas")
    dimensions = source.dimension

    def extract_attributes(entries: DataFrame) -> DataFrame:
        attributes = filter_benefit_attributes(
            activity_from_documents(entries), dimensions
        )
        return attributes.select(
            "avance_id", "solicitud_id", "type_name", "detalle", "fecha"
        )

    def build_mart(requests: DataFrame, attributes: DataFrame) -> DataFrame:
        enriched = with_area(requests.withColumnRenamed("area", "area_id"), dimensions)
        return _match_outcomes(
            filter_benefit_requests(enriched, parent_areas), attributes
        )

    requests = source.read("peticions").select("_id", "area")
    request_updates = decode_entity_documents(raw_updates, REQUESTS).select(
        "_id", "area", "seq"
    )
    entry_updates = decode_entity_documents(raw_updates, PROGRESS).drop("descripcion")
    entry_updates = materialize(upsert(None, entry_updates, "_id", ["seq"]), "entries")
    replaced = broadcast_if_small(
        entry_updates.select(F.col("_id").alias("avance_id"), "corrida")
    )
    baseline = extract_attributes(source.read("avances")).join(
        replaced, "avance_id", "left"
    )
    baseline = reusable(baseline, "attributes")
    unchanged = baseline.filter(F.col("corrida").isNull()).drop("corrida")

    before = partial(build_mart, requests, baseline)
    upserted = upsert(requests, request_updates, "_id", ["seq"])
    after = partial(
        build_mart, upserted, unchanged.unionByName(extract_attributes(entry_updates))
    )
    return diff_snapshots(*run_concurrently(spark, [before, after]))
