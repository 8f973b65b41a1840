"""Integrity audits across documents: orphaned foreign keys, overridden links and stale states."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseloom.functions.nulls import not_null
from caseloom.functions.text import drop_null_ids
from caseloom.operators.skew import reusable, salted_join
from caseloom.sources.collections import Source


class ForeignKey(NamedTuple):
    """A scalar or array field in collection `origin` that references ids in collection `target`."""

    origin: str
    campo: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("peticions", "area", "areas"),
    ForeignKey("peticions", "usuario", "usuarios"),
    ForeignKey("peticions", "solicitante", "solicitantes"),
    ForeignKey("peticions", "afectadas", "personaafectadas"),
    ForeignKey("peticions", "responsables", "personaresponsables"),
    ForeignKey("peticions", "estado", "avanceestados"),
    ForeignKey("peticions", "canal", "canals"),
    ForeignKey("peticions", "tipo", "tipopeticions"),
    ForeignKey("avances", "peticion", "peticions"),
    ForeignKey("avances", "usuario", "usuarios"),
    ForeignKey("avances", "estado", "avanceestados"),
    ForeignKey("avances", "metadatos.tipo", "tipometadatos"),
    ForeignKey("personaafectadas", "tipoIdentificacionId", "tipoidentificacions"),
    ForeignKey("personaafectadas", "infoDemografica.generoId", "generos"),
)


def count_orphans(
    source: Source, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count total, null and orphaned references for each foreign key.

    Each collection is scanned once for all its keys. Values are aggregated before the join, so a
    hot key is looked up only once.
    """

    def read_references(origin: str) -> DataFrame:
        documents = source.read(origin)
        tagged_values = [
            _tag_foreign_key_values(documents, key.campo, i)
            for i, key in enumerate(keys)
            if key.origin == origin
        ]
        return documents.select(F.inline(F.concat(*tagged_values)))

    def read_target_ids(target: str) -> DataFrame:
        ids = source.read(target).select("_id")
        return ids.withColumns({"target": F.lit(target), "value": F.col("_id")})

    references = reduce(
        DataFrame.union, map(read_references, {key.origin for key in keys})
    )
    target_ids = reduce(
        DataFrame.union, map(read_target_ids, {key.target for key in keys})
    )
    # Add zero counts so foreign keys with no values still appear in the result.
    zero_counts = source.spark.range(len(keys)).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    key_metadata = {
        field: F.lit([getattr(key, field) for key in keys])[F.col("link")]
        for field in ForeignKey._fields
    }

    ref_count = F.col("count")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("_id").isNull()
    return (
        references.groupBy("link", "value")
        .count()
        .union(zero_counts)
        .withColumns(key_metadata)
        .join(target_ids, ["target", "value"], "left")
        .groupBy("origin", "campo")
        .agg(
            F.sum(ref_count).alias("refs"),
            F.sum(F.when(is_null, ref_count).otherwise(0)).alias("null_refs"),
            F.sum(F.when(is_orphan, ref_count).otherwise(0)).alias("orphan_refs"),
            F.count_if(is_orphan).alias("distinct_orphans"),
        )
    )


def _tag_foreign_key_values(documents: DataFrame, path: str, key_index: int) -> Column:
    """Convert a scalar or array field to an array of (`link`, `value`) structs."""
    is_array = isinstance(documents.select(path).schema[0].dataType, ArrayType)
    values = F.coalesce(path, F.array()) if is_array else F.array(path)
    return F.transform(
        values, lambda v: F.struct(F.lit(key_index).alias("link"), v.alias("value"))
    )


def find_overridden_links(requests: DataFrame, people: DataFrame) -> DataFrame:
    """Return links from a request to an existing person that another request's link overrides."""
    links = requests.withColumn(
        "shared", F.size(drop_null_ids(F.col("afectadas"))) > 1
    ).select(
        F.col("_id").alias("solicitud_id"),
        "shared",
        F.explode(F.array_distinct("afectadas")).alias("persona_id"),
    )
    resolved_links = links.groupBy("persona_id").agg(
        F.max(F.struct("shared", "solicitud_id"))["solicitud_id"].alias("winner_id"),
        F.count("*").alias("claims"),
    )
    person_ids = people.select(F.col("_id").alias("persona_id"))
    resolved_links = reusable(
        resolved_links.join(person_ids, "persona_id", "left_semi"), "winners"
    )
    conflicts = resolved_links.filter(F.col("claims") > 1)
    conflicting_links = salted_join(
        links, conflicts, "persona_id", spread_by=["solicitud_id"]
    )
    linked_requests = resolved_links.select(
        F.col("winner_id").alias("solicitud_id"), F.lit(True).alias("wins")
    )
    return (
        conflicting_links.filter(F.col("solicitud_id") != F.col("winner_id"))
        .join(linked_requests.distinct(), "solicitud_id", "left")
        .withColumn("request_vanishes", F.col("wins").isNull())
        .select("persona_id", "solicitud_id", "winner_id", "claims", "request_vanishes")
    )


def find_stale_states(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return requests whose state or last-progress date differs from their latest dated entry."""
    latest_entries = (
        entries.filter(not_null("fecha"))
        .groupBy(F.col("peticion").alias("_id"))
        .agg(F.max(F.struct("fecha", "_id", "estado")).alias("entry"))
    )
    comparison = requests.join(latest_entries, "_id").select(
        "_id",
        F.col("entry._id").alias("avance_id"),
        F.col("estado").alias("stored_estado"),
        F.col("entry.estado").alias("entry_estado"),
        F.col("fechaUltimoAvance").alias("stored_fecha"),
        F.col("entry.fecha").alias("entry_fecha"),
        (~F.col("estado").eqNullSafe(F.col("entry.estado"))).alias("state_differs"),
        (~F.col("fechaUltimoAvance").eqNullSafe(F.col("entry.fecha"))).alias(
            "date_differs"
        ),
    )
    return comparison.filter(F.col("state_differs") | F.col("date_differs"))


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys, which can cause rows to be dropped from the marts."""
    return count_orphans(Source(spark, source_dir))


def contested_person_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find links dropped by the one-request-per-person rule and flag requests left unlinked."""
    source = Source(spark, source_dir)
    return find_overridden_links(
        source.read("peticions"), source.read("personaafectadas")
    )


def request_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find requests whose denormalized status is out of sync with their progress entries."""
    source = Source(spark, source_dir)
    return find_stale_states(source.read("peticions"), source.read("avances"))
