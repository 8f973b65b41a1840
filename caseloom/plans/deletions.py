"""Propagate soft deletes from the source to the loaded tables.

Loads never delete, so this is a separate step. It removes a deleted document's row and attributes
and clears references to it. Deletes do not cascade further, even to a deleted request's progress
entries and people, and no new links are created. The next refresh updates the marts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from caseloom.functions.documents import decode_field
from caseloom.functions.nulls import not_null
from caseloom.model.entities import APPLICANTS, ENTITIES, KEYED_TABLES, REQUESTS, Entity
from caseloom.model.schemas import STAMP, texts
from caseloom.operators.lookup import semi_join, update_from
from caseloom.operators.reshape import conform_columns
from caseloom.operators.skew import broadcast_if_small
from caseloom.plans.nightly import ACCEPTED, classify_readings
from caseloom.plans.people import ROLES, Role, store_links
from caseloom.plans.refresh import merge_staged, stage_documents
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

_LINKS_SCHEMA = texts(
    "_id",
    "solicitud_id",
    "avance_id",
    "solicitante_id",
    "afectadas_ids",
    "responsables_ids",
)


def find_deletions(readings: DataFrame) -> DataFrame:
    """Return documents whose latest reading has a valid `deletedAt`, with its batch date."""
    deleted_at = decode_field(F.col("parsed"), StructField("deletedAt", STAMP))
    reading = F.struct(deleted_at.alias("deleted_at"), "corrida")
    latest = (
        classify_readings(readings)
        .filter(F.col("verdict") == ACCEPTED)
        .select(
            "coleccion",
            F.col("document_id").alias("_id"),
            "seq",
            reading.alias("reading"),
        )
        .groupBy("coleccion", "_id")
        .agg(F.max_by("reading", "seq").alias("last"))
    )
    return latest.select("coleccion", "_id", "last.*").filter(not_null("deleted_at"))


def apply_deletions(warehouse: Warehouse, deletions: DataFrame) -> None:
    """Delete documents by (`coleccion`, `_id`) from the seven tables, writing only the changes.

    The steps are independent and idempotent, so rerunning produces the same tables, even after an
    interruption.
    """
    deleted_keys = materialize(deletions.select("_id", "coleccion"), "deletions")
    deleted = {
        entity: deleted_keys.filter(F.col("coleccion") == entity.collection)
        for entity in ENTITIES
    }

    def delete_rows(table_name: str, join_key: str, entity: Entity) -> None:
        table = warehouse.table(table_name)
        rows = table.read()
        table.replace_keys(
            rows.limit(0), "_id", removed=semi_join(rows, join_key, deleted[entity])
        )

    def apply_to_entity(entity: Entity) -> None:
        delete_rows(entity.table, "_id", entity)
        if entity is not APPLICANTS:
            warehouse.table(entity.table).revise(
                None, partial(_clear_deleted_links, deleted=deleted)
            )

    jobs = [partial(apply_to_entity, entity) for entity in ENTITIES]
    for entity in ENTITIES:
        if entity.attributes:
            jobs.append(
                partial(
                    delete_rows,
                    entity.attributes.table,
                    entity.attributes.owner,
                    entity,
                )
            )
    run_concurrently(warehouse.spark, jobs)


def _clear_deleted_links(
    rows: DataFrame, deleted: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return `rows` with all references to deleted documents cleared."""
    foreign_keys = {"solicitud_id": REQUESTS, "solicitante_id": APPLICANTS}
    for column, entity in (
        foreign_keys | {role.single_id: role.entity for role in ROLES}
    ).items():
        if column in rows.columns:
            rows = update_from(
                rows, column, deleted[entity], {column: F.lit(None).cast("string")}
            )
    for role in ROLES:
        if role.id_list in rows.columns:
            rows = _remove_deleted_people(rows, role, deleted[role.entity])
    return rows


def _remove_deleted_people(
    requests: DataFrame, role: Role, deleted: DataFrame
) -> DataFrame:
    """Remove deleted people from each request's id array and comma-separated id string."""
    ids_column = f"{role.id_list}_ids"
    person_ids = F.split(ids_column, ",")
    matched = semi_join(
        requests.select("_id", F.explode(person_ids).alias("person")), "person", deleted
    )
    deleted_by_request = matched.groupBy("_id").agg(
        F.collect_set("person").alias("_lost")
    )
    deleted_by_request = broadcast_if_small(
        materialize(deleted_by_request, "lost-people")
    )

    def drop_deleted(ids: Column) -> Column:
        return F.filter(ids, lambda x: ~F.array_contains("_lost", x).eqNullSafe(True))

    updates = {
        ids_column: F.array_join(drop_deleted(person_ids), ","),
        role.id_list: drop_deleted(F.col(role.id_list)),
    }
    return (
        requests.join(deleted_by_request, "_id", "left")
        .withColumns(updates)
        .drop("_lost")
    )


def propagate_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven tables, apply deletions, and return the remaining rows and links."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    nightly_readings = source.read("relecturas")
    for readings in (None, nightly_readings):
        merge_staged(warehouse, stage_documents(source, warehouse, readings))
        store_links(warehouse, source.dimension)
    apply_deletions(warehouse, find_deletions(nightly_readings))
    tables = [
        conform_columns(warehouse.read(name), _LINKS_SCHEMA).select(
            F.lit(name).alias("tabla"), "*"
        )
        for name in KEYED_TABLES
    ]
    return reduce(DataFrame.unionByName, tables)
