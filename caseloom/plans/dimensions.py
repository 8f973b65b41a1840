"""Reload dimension tables and other collections via JSON snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.model.dimensions import DIMENSIONS, USERS, Dimension
from caseloom.model.schemas import SCHEMAS
from caseloom.operators.clean import lower_case_columns
from caseloom.operators.hierarchy import (
    PARENTS_FIRST_ORDER,
    order_parents_first,
    walk_hierarchy,
)
from caseloom.operators.reshape import conform_columns, unnest
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.files import empty_dataframe
from caseloom.sources.json_files import read_snapshot, take_snapshot, write_json_lines
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)


def reload_dimensions(
    source: Source,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    dependents: Sequence[str] = (),
) -> None:
    """Overwrite each dimension table with a fresh snapshot of its collection.

    The tables named in `dependents` are then truncated so that callers can rebuild them against
    the new ids. No other table changes.
    """

    def write_dimension(dimension: Dimension, documents: DataFrame) -> None:
        df = conform_columns(documents, dimension.columns)
        if dimension.parent:
            hierarchy = walk_hierarchy(df, dimension.parent)
            report_cycles(warehouse, dimension.table, hierarchy)
            order_by = [F.asc_nulls_last(name) for name in PARENTS_FIRST_ORDER]
            df = df.join(hierarchy, "_id").orderBy(*order_by, "_id").select(df.columns)
        warehouse.table(dimension.table).replace(lower_case_columns(df))

    def reload_dimension(dimension: Dimension) -> None:
        folder = warehouse.folder("snapshots", dimension.collection)
        write_dimension(
            dimension, take_snapshot(source.read(dimension.collection), folder)
        )

    def reload_catalog_dims() -> None:
        collection = F.col("coleccion")
        folder = warehouse.folder("snapshots", "catalogos")
        snapshot = take_snapshot(
            source.read("catalogos"), folder, partition_by="coleccion"
        )
        write_jobs = [
            partial(write_dimension, d, snapshot.filter(collection == d.collection))
            for d in catalog_dims
        ]
        run_concurrently(source.spark, write_jobs)

    catalog_dims = [d for d in dimensions if source.is_catalogued(d.collection)]
    jobs = [partial(reload_dimension, d) for d in dimensions if d not in catalog_dims]
    run_concurrently(
        source.spark, [*jobs, reload_catalog_dims] if catalog_dims else jobs
    )
    for table in map(warehouse.table, dependents):
        if table.exists():
            table.update(lambda df: empty_dataframe(source.spark, df.schema))


def report_cycles(warehouse: Warehouse, table: str, hierarchy: DataFrame) -> None:
    """Write the ids that have no path to a root to the `<table>_loops` report."""
    unreachable_ids = hierarchy.filter(F.col("depth").isNull()).select("_id")
    if count := warehouse.report(f"{table}_loops").replace(unreachable_ids).count():
        log.warning("%d rows of %s are on or below a loop of parents", count, table)


def refresh_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload only the user table, to pick up staff changes between full refreshes."""
    warehouse = Warehouse.scratch(spark)
    reload_dimensions(Source(spark, source_dir), warehouse, [USERS])
    return warehouse.read(USERS.table)


def refresh_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload all twelve dimension tables and return their union, with the table name in `tabla`."""
    warehouse = Warehouse.scratch(spark)
    reload_dimensions(Source(spark, source_dir), warehouse)
    tables = [
        warehouse.read(d.table).withColumn("tabla", F.lit(d.table)) for d in DIMENSIONS
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    ).select(
        "tabla",
        "_id",
        "nombre",
        "parent",
        "tipo",
        "tienefecha",
        "cuil",
        "area",
        "apellido",
    )


def order_areas_parents_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the areas in topological order so inserts satisfy a self-referencing foreign key."""
    ordered = order_parents_first(Source(spark, source_dir).read("areas"), "parent")
    report_cycles(Warehouse.scratch(spark), "areas", ordered)
    return ordered


def snapshot_collection_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the progress entries as JSON and read them back with their attributes exploded."""
    folder = Warehouse.scratch(spark).folder("snapshots", "avances")
    write_json_lines(Source(spark, source_dir).read("avances"), folder)
    snapshot = read_snapshot(spark, folder, SCHEMAS["avances"])
    entries = snapshot.withColumn("elements", F.array_size("metadatos"))
    parent_columns = [name for name in entries.columns if name != "metadatos"]
    return unnest(entries, "metadatos", parent_columns, pad_empty=True).select(
        *parent_columns,
        F.coalesce("ordinal", F.lit(0)).alias("ordinal"),
        F.col("element._id").alias("element_id"),
        "element.tipo",
        "element.detalle",
        F.col("element.fecha").alias("element_fecha"),
    )
