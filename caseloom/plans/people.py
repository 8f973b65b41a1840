"""Link people to the requests that reference them, and enrich affected people.

Each person links to at most one request. Multi-person requests take precedence over single-person
requests, with ties broken by the highest request `_id`. Links are overwritten but never cleared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import AGE_BANDS, CHILD_AGE_BANDS, age_band, age_in_years
from caseloom.functions.nulls import not_null
from caseloom.functions.text import drop_null_ids
from caseloom.model.dimensions import Dimensions
from caseloom.model.entities import AFFECTED, REQUESTS, RESPONSIBLE, Entity
from caseloom.operators.lookup import semi_join, look_up, update_from
from caseloom.plans.load import reload_tables, seed_tables
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse


@dataclass(frozen=True)
class Role:
    """A person's role in a request: the people entity and the request columns that reference it."""

    entity: Entity
    id_list: str
    single_id: str


AS_AFFECTED = Role(AFFECTED, "afectadas", "afectada_id_single")
AS_RESPONSIBLE = Role(RESPONSIBLE, "responsables", "responsable_id_single")
ROLES = (AS_AFFECTED, AS_RESPONSIBLE)

_INITIAL_LINKS_LABEL = "first-links"


def with_single_ids(requests: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Set each role's single id where exactly one person is listed; otherwise keep its value."""
    single_id_columns = {}
    for role in roles:
        ids = drop_null_ids(F.col(role.id_list))
        single_id = F.when(F.size(ids) == 1, F.nullif(ids[0], F.lit("")))
        has_column = role.single_id in requests.columns
        single_id_columns[role.single_id] = (
            F.coalesce(single_id, role.single_id) if has_column else single_id
        )
    return requests.withColumns(single_id_columns)


def get_link_candidates(requests: DataFrame, role: Role) -> DataFrame:
    """Return (request `_id`, `person`) pairs, with `shared` flagging multi-person requests."""
    ids = drop_null_ids(F.col(role.id_list))
    person_ids = F.concat(
        F.array(role.single_id), F.when(F.size(ids) > 1, ids).otherwise(F.array())
    )
    candidates = with_single_ids(requests, [role]).select(
        "_id", F.posexplode(person_ids)
    )
    return candidates.select(
        "_id", F.col("col").alias("person"), (F.col("pos") > 0).alias("shared")
    )


def link_people(
    people: DataFrame, requests: DataFrame, role: Role, only: DataFrame | None = None
) -> DataFrame:
    """Set `solicitud_id` for each referenced person, optionally limited to the `_id`s in `only`.

    Candidates are pre-aggregated to one per person before the shuffle, regardless of key skew.
    """
    candidates = get_link_candidates(requests, role)
    return _apply_link_candidates(
        people, candidates if only is None else semi_join(candidates, "person", only)
    )


def link_batch(
    people: DataFrame, requests: DataFrame, role: Role, batch_size: int
) -> DataFrame:
    """Link people using only the first `batch_size` single-person requests, ordered by `_id`."""
    if batch_size < 0:
        raise ValueError("batch_size must not be negative")
    single_person_requests = with_single_ids(requests, [role]).filter(
        not_null(role.single_id)
    )
    candidates = single_person_requests.select("_id", role.single_id, F.lit(False))
    return _apply_link_candidates(people, candidates.orderBy("_id").limit(batch_size))


def _apply_link_candidates(people: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply each person's top-ranked (request id, person id, multi-person flag) candidate."""
    candidates = candidates.toDF("_id", "person", "shared")
    best_matches = candidates.groupBy("person").agg(
        F.max(F.struct("shared", "_id")).alias("winner")
    )
    return update_from(
        people, "_id", best_matches, {"solicitud_id": "winner._id"}, "person"
    )


def label_identity(people: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Set the ID document type and gender labels, both only where the ID type lookup matches."""
    id_types = dimensions("tipoidentificacion")
    joined = look_up(
        people, "tipoidentificacionid", id_types, {"_paper": F.struct("nombre")}
    )
    joined = look_up(joined, "generoid", dimensions("generos"), {"_gender": "nombre"})
    labels = {}
    for name, lookup_column in {
        "tipoidentificacion": "_paper.nombre",
        "genero": "_gender",
    }.items():
        existing = F.col(name) if name in people.columns else None
        labels[name] = F.when(
            F.col("_paper").isNotNull(), F.col(lookup_column)
        ).otherwise(existing)
    return joined.withColumns(labels).drop("_paper", "_gender")


def add_age_bands(people: DataFrame) -> DataFrame:
    """Add the general and child-specific age band columns."""
    years = F.col("_years")
    bands = {
        "rango_etario": age_band(years, AGE_BANDS),
        "rango_etario_infantil": age_band(years, CHILD_AGE_BANDS),
    }
    people_with_age = people.withColumn("_years", age_in_years(F.col("edad")))
    return people_with_age.withColumns(bands).drop("_years")


def enrich_people(
    people: DataFrame,
    requests: DataFrame,
    role: Role,
    dimensions: Dimensions,
    only: DataFrame | None = None,
) -> DataFrame:
    """Link people to requests and, for affected people, add identity labels and age bands."""
    linked = link_people(people, requests, role, only)
    return (
        add_age_bands(label_identity(linked, dimensions))
        if role is AS_AFFECTED
        else linked
    )


def store_people(
    warehouse: Warehouse,
    dimensions: Dimensions,
    roles: Sequence[Role] = ROLES,
    label: str = "",
) -> None:
    """Write the derived columns into the stored people tables."""
    requests = warehouse.read(REQUESTS.table)

    def update_table(role: Role) -> None:
        enrich = partial(
            enrich_people, requests=requests, role=role, dimensions=dimensions
        )
        warehouse.table(role.entity.table).update(enrich, label)

    run_concurrently(warehouse.spark, [partial(update_table, role) for role in roles])


def store_links(
    warehouse: Warehouse,
    dimensions: Dimensions,
    roles: Sequence[Role] = ROLES,
    label: str = "",
) -> None:
    """Write single ids to the request table and derived columns to the people tables."""
    request_table = warehouse.table(REQUESTS.table)
    update_requests = partial(
        request_table.update, partial(with_single_ids, roles=roles), label
    )
    update_people = partial(store_people, warehouse, dimensions, roles, label)
    run_concurrently(warehouse.spark, [update_requests, update_people])


def _run_initial_load(
    source: Source, warehouse: Warehouse, roles: Sequence[Role]
) -> None:
    seed_tables(source, warehouse, [REQUESTS, *[role.entity for role in roles]])
    store_links(warehouse, source.dimension, roles, _INITIAL_LINKS_LABEL)


def enrich_affected_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each affected person's linked request, ID document type, gender and both age bands."""
    warehouse = Warehouse.scratch(spark)
    _run_initial_load(Source(spark, source_dir), warehouse, [AS_AFFECTED])
    label_columns = [
        "tipoidentificacion",
        "genero",
        "rango_etario",
        "rango_etario_infantil",
    ]
    return warehouse.read(AFFECTED.table).select("_id", "solicitud_id", *label_columns)


def link_responsible_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the request linked to each responsible person."""
    warehouse = Warehouse.scratch(spark)
    _run_initial_load(Source(spark, source_dir), warehouse, [AS_RESPONSIBLE])
    return warehouse.read(RESPONSIBLE.table).select("_id", "solicitud_id")


def extract_single_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's affected and responsible person id, where the role has exactly one."""
    requests = with_single_ids(Source(spark, source_dir).rows(REQUESTS))
    return requests.select("_id", *[role.single_id for role in ROLES])


def link_people_batch(
    spark: SparkSession, source_dir: str, batch_size: int = 1000
) -> DataFrame:
    """Return affected people's links from one batch of up to `batch_size` single-person requests."""
    source = Source(spark, source_dir)
    linked = link_batch(
        source.rows(AFFECTED), source.rows(REQUESTS), AS_AFFECTED, batch_size
    )
    return linked.select("_id", "solicitud_id")


def relink_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's linked request before and after loading the nightly extracts."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load = partial(_run_initial_load, source, warehouse, ROLES)
    reload_tables(
        source, warehouse, [REQUESTS, AFFECTED, RESPONSIBLE], after=initial_load
    )
    store_links(warehouse, source.dimension)

    def compare_links(role: Role) -> DataFrame:
        table = role.entity.table
        previous_columns = {"previous_solicitud_id": "solicitud_id"}
        initial_snapshot = warehouse.table(table).read_written(_INITIAL_LINKS_LABEL)
        people = look_up(
            warehouse.read(table), "_id", initial_snapshot, previous_columns
        )
        return people.select(
            F.lit(table).alias("tabla"), "_id", *previous_columns, "solicitud_id"
        )

    return reduce(DataFrame.unionByName, map(compare_links, ROLES))
