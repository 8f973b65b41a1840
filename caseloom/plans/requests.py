"""Enrich requests with their creator and labels from the dimension tables.

All lookups chain into one plan, so the request table is read and written once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.functions.text import full_name, judicial_department
from caseloom.model.dimensions import Dimensions
from caseloom.model.entities import PROGRESS, REQUESTS
from caseloom.operators.lookup import look_up, update_from
from caseloom.plans.load import reload_tables, seed_tables
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse

LABELS = (
    "tipolugar",
    "area",
    "parent_area",
    "canal",
    "tipo",
    "subtipo",
    "estado",
    "usuario_carga",
    "area_carga",
    "complejo",
)


@dataclass(frozen=True)
class _Lookup:
    """A request's join key, a lookup table unique on `_id`, and the label columns it provides."""

    key: str
    table: DataFrame
    labels: Mapping[str, Column | str]


def first_entry_order() -> Column:
    """Return a sort key for progress entries: date ascending, nulls last, ties broken by `_id`."""
    return F.struct(F.col("fecha").isNull(), "fecha", "_id")


def with_creator(requests: DataFrame, progress: DataFrame) -> DataFrame:
    """Set each request's `usuario_id` to the author of its first progress entry, even if null."""
    creators = progress.groupBy("solicitud_id").agg(
        F.min_by("usuario_id", first_entry_order()).alias("creator")
    )
    return update_from(
        requests, "_id", creators, {"usuario_id": "creator"}, "solicitud_id"
    )


def with_parent_name(hierarchy: DataFrame, parent_key: str) -> DataFrame:
    """Add `parent_name`, the `nombre` of each row's immediate parent."""
    return look_up(hierarchy, parent_key, hierarchy, {"parent_name": "nombre"})


def complexes_by_name(units: DataFrame) -> DataFrame:
    """Deduplicate facilities by `nombre`, which is not unique, keeping the maximum `complejo`."""
    return units.groupBy("nombre").agg(F.max("complejo").alias("complejo"))


def _area_lookup(dimensions: Dimensions) -> _Lookup:
    areas = with_parent_name(dimensions("areas"), "parent")
    return _Lookup("area_id", areas, {"area": "nombre", "parent_area": "parent_name"})


def _type_lookup(dimensions: Dimensions) -> _Lookup:
    types = with_parent_name(dimensions("tipopeticions"), "tipo")
    return _Lookup("subtipo_id", types, {"tipo": "parent_name", "subtipo": "nombre"})


def _user_lookup(dimensions: Dimensions) -> _Lookup:
    users = look_up(
        dimensions("usuarios"), "area", dimensions("areas"), {"area_name": "nombre"}
    )
    name = full_name(F.col("nombre"), F.col("apellido"))
    return _Lookup(
        "usuario_id", users, {"usuario_carga": name, "area_carga": "area_name"}
    )


def _classification_lookups(dimensions: Dimensions) -> list[_Lookup]:
    return [
        _Lookup("tipolugar_id", dimensions("tipolugar"), {"tipolugar": "nombre"}),
        _area_lookup(dimensions),
        _Lookup("canal_id", dimensions("canal"), {"canal": "nombre"}),
        _type_lookup(dimensions),
    ]


def _apply_lookups(requests: DataFrame, *lookups: _Lookup) -> DataFrame:
    for lookup in lookups:
        requests = look_up(requests, lookup.key, lookup.table, lookup.labels)
    return requests


def with_area(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Recompute `area` and `parent_area`."""
    return _apply_lookups(requests, _area_lookup(dimensions))


def with_type(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Recompute `subtipo` and its parent type, `tipo`."""
    return _apply_lookups(requests, _type_lookup(dimensions))


def with_classification(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Recompute the location type, area, parent area, channel, type and subtype labels."""
    return _apply_lookups(requests, *_classification_lookups(dimensions))


def with_state(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Update `estado`, keeping its value if the state is unmatched or has a null name."""
    named_states = dimensions("avanceestados").filter(not_null("nombre"))
    return update_from(requests, "estado_id", named_states, {"estado": "nombre"})


def label_requests(
    requests: DataFrame, progress: DataFrame, dimensions: Dimensions, units: DataFrame
) -> DataFrame:
    """Set the creator and then all `LABELS`, keeping existing labels where a lookup has no match."""
    requests = with_creator(requests, progress)
    for lookup in [*_classification_lookups(dimensions), _user_lookup(dimensions)]:
        requests = update_from(requests, lookup.key, lookup.table, lookup.labels)
    requests = with_state(requests, dimensions)
    complexes = complexes_by_name(units)
    return update_from(requests, "lugar", complexes, {"complejo": "complejo"}, "nombre")


def relabel_requests(requests: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Recompute the eight classification and user labels, clearing any with no lookup match."""
    labelled = _apply_lookups(
        requests, *_classification_lookups(dimensions), _user_lookup(dimensions)
    )
    return labelled.fillna({"usuario_carga": " "})


def with_department(legal_entities: DataFrame) -> DataFrame:
    """Add `departamento_judicial`, parsed from each legal entity's name."""
    return legal_entities.withColumn(
        "departamento_judicial", judicial_department(F.col("nombre"))
    )


def store_departments(warehouse: Warehouse, dimensions: Dimensions) -> DataFrame:
    """Overwrite the legal entities table, adding the judicial department parsed from each name."""
    table = "entidadesjuridicas"
    return warehouse.table(table).replace(with_department(dimensions(table)))


def store_labels(
    warehouse: Warehouse, dimensions: Dimensions, units: DataFrame
) -> DataFrame:
    """Label the stored requests and legal entities, and return the request table."""
    progress = warehouse.read(PROGRESS.table)
    apply_labels = partial(
        label_requests, progress=progress, dimensions=dimensions, units=units
    )
    update_requests = partial(warehouse.table(REQUESTS.table).update, apply_labels)
    update_departments = partial(store_departments, warehouse, dimensions)
    return run_concurrently(warehouse.spark, [update_requests, update_departments])[0]


def _run_initial_load(source: Source, warehouse: Warehouse) -> DataFrame:
    seed_tables(source, warehouse, [REQUESTS, PROGRESS])
    return store_labels(warehouse, source.dimension, source.read("unidades"))


def enrich_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's creator and all `LABELS` after an initial load."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    return _run_initial_load(source, warehouse).select("_id", "usuario_id", *LABELS)


def reenrich_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return creators and labels after loading the nightly extracts into an already labelled table."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load = partial(_run_initial_load, source, warehouse)
    reload_tables(source, warehouse, [REQUESTS, PROGRESS], after=initial_load)
    labelled = store_labels(warehouse, source.dimension, source.read("unidades"))
    return labelled.select("_id", "usuario_id", *LABELS)


def relabel_requests_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's classification and user labels, using only the current lookup tables."""
    source = Source(spark, source_dir)
    label_columns = [name for name in LABELS if name not in ("estado", "complejo")]
    return relabel_requests(source.rows(REQUESTS), source.dimension).select(
        "_id", *label_columns
    )


def first_progress_creator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's recorded user and the creator derived from its first progress entry."""
    source = Source(spark, source_dir)
    requests = source.rows(REQUESTS).withColumn(
        "recorded_usuario_id", F.col("usuario_id")
    )
    enriched = with_creator(requests, source.rows(PROGRESS))
    return enriched.select("_id", "recorded_usuario_id", "usuario_id")
