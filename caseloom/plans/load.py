"""Load and incrementally update the five entity tables. Loads never delete rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.functions.nulls import not_null
from caseloom.model.entities import (
    AFFECTED,
    APPLICANTS,
    PROGRESS,
    REQUESTS,
    RESPONSIBLE,
    VERSION_COLUMN,
    Entity,
)
from caseloom.operators.clean import nullify_missing_values
from caseloom.operators.lookup import semi_join, anti_join
from caseloom.operators.merge import upsert
from caseloom.operators.reshape import derive_columns
from caseloom.operators.skew import is_small
from caseloom.plans.extract import StagedDocuments, report_rejected
from caseloom.plans.nightly import stage_readings, staged_readings
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.mixed_files import FileLoad, load_files
from caseloom.sources.parquet_files import FILE_ORDER, count_by_file
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def seed_tables(
    source: Source, warehouse: Warehouse, entities: Sequence[Entity]
) -> None:
    """Initialize tables from a full extract. Its ids are unique, so no merge is needed."""

    def seed(entity: Entity) -> None:
        warehouse.table(entity.table).replace(source.rows(entity), label="seed")
        report_rejected(source, warehouse, entity.collection)

    run_concurrently(source.spark, [partial(seed, entity) for entity in entities])


def merge_documents(
    warehouse: Warehouse, staged: StagedDocuments, label: str = ""
) -> int:
    """Upsert staged documents into their table and return the submitted count.

    Columns added by downstream jobs, such as links and labels, are preserved.
    """
    entity = staged.entity
    order_by = staged.document_order
    incoming = staged.rows.select(*entity.stored_columns, *order_by)
    table = warehouse.table(entity.table)

    def merge() -> None:
        if (
            table.exists()
            or not incoming.groupBy("_id").count().filter("count > 1").isEmpty()
        ):
            merge_into(table, incoming, order_by, label, entity.version)
        else:
            table.replace(incoming.select(entity.stored_columns), label)

    write_report = partial(report_submitted, warehouse, entity.table, staged.rows)
    return run_concurrently(warehouse.spark, [write_report, merge])[0]


def merge_into(
    table: Table,
    incoming: DataFrame,
    order_by: Sequence[str],
    label: str,
    version_column: str | None = None,
    insert_only: Sequence[str] = (),
) -> None:
    """Upsert `incoming` into `table` on `_id`, writing only new or changed rows."""

    def apply_upsert(existing: DataFrame | None) -> DataFrame:
        return upsert(existing, incoming, "_id", order_by, version_column, insert_only)

    def deduplicate_incoming() -> DataFrame:
        """Deduplicate the initial load, shuffling and merging only rows with duplicate ids."""
        counts = incoming.groupBy(F.col("_id").alias("_repeated")).count()
        duplicate_ids = materialize(
            counts.filter("count > 1").drop("count"), "repeated"
        )
        duplicate_rows = semi_join(incoming, "_id", duplicate_ids, "_repeated")
        unique_rows = anti_join(
            incoming, "_id", duplicate_ids, "_repeated", F.lit(True)
        ).drop(*order_by)
        return upsert(
            None, duplicate_rows, "_id", order_by, version_column, insert_only
        ).unionByName(unique_rows)

    if not table.exists():
        table.replace(
            apply_upsert(None) if is_small(incoming) else deduplicate_incoming(), label
        )
    elif not incoming.isEmpty():
        table.revise(incoming, apply_upsert, label)


def merge_files(
    warehouse: Warehouse,
    folder: str,
    prefix: str,
    table: str,
    schema: StructType,
    derived_columns: Mapping[str, Column] | None = None,
    label: str = "",
) -> FileLoad:
    """Upsert externally staged `<prefix>*.parquet` files, ordered by file name and row position.

    Files may be corrupt or deviate from `schema`; see `load_files`. If `schema` includes the
    version column, updates require a version change. `derived_columns` may also reference
    `source_file`. The `<table>_files` report lists every file in name order with its row count,
    or null if it was skipped.
    """
    if "_id" not in schema.names:
        raise ValueError("The columns must include _id")
    file_load = load_files(warehouse.spark, folder, schema, prefix, skip_bad=True)
    valid_rows = derive_columns(
        nullify_missing_values(file_load.ordered_rows), derived_columns
    ).filter(not_null("_id"))
    version_column = VERSION_COLUMN if VERSION_COLUMN in schema.names else None
    merge_into(
        warehouse.keyed_table(table),
        materialize(valid_rows, "rows"),
        FILE_ORDER,
        label,
        version_column,
    )
    warehouse.report(f"{table}_files").replace(file_load.report.orderBy("source_file"))
    log.info("%d rows submitted to %s", file_load.total, table)
    return file_load


def report_submitted(warehouse: Warehouse, table: str, rows: DataFrame) -> int:
    """Write per-file submitted row counts to the `<table>_files` report and return the total."""
    file_counts = warehouse.report(f"{table}_files").replace(count_by_file(rows))
    submitted = file_counts.agg(F.sum("submitted")).first()[0] or 0
    log.info("%d rows submitted to %s", submitted, table)
    return submitted


def reload_tables(
    source: Source,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    after: Callable[[], object] = lambda: None,
) -> None:
    """Stage all nightly batches and merge their documents in `seq` order.

    `after` is a prerequisite job on the tables that must finish before the merges start. Staging
    does not touch the tables, so it runs concurrently with that job.
    """
    stage = partial(stage_readings, source.read("relecturas"), warehouse, entities)
    run_concurrently(source.spark, [after, stage])
    merge_jobs = [
        partial(merge_documents, warehouse, staged_readings(warehouse, e))
        for e in entities
    ]
    run_concurrently(source.spark, merge_jobs)


def load_table(source: Source, warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Load a table from the full extract and all nightly batches; return the entity's columns."""
    seed = partial(seed_tables, source, warehouse, [entity])
    reload_tables(source, warehouse, [entity], after=seed)
    return warehouse.read(entity.table).select(*entity.columns)


def load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the request table, inserting new documents and updating those whose version changed."""
    return load_table(Source(spark, source_dir), Warehouse.scratch(spark), REQUESTS)


def load_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the progress table. Entries have no version column, so the latest reading is kept."""
    return load_table(Source(spark, source_dir), Warehouse.scratch(spark), PROGRESS)


def load_affected_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the affected-people table, updating rows only when their version changes."""
    return load_table(Source(spark, source_dir), Warehouse.scratch(spark), AFFECTED)


def load_responsible_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the responsible-people table, updating rows only when their version changes."""
    return load_table(Source(spark, source_dir), Warehouse.scratch(spark), RESPONSIBLE)


def load_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the applicant table, updating rows only when their version changes."""
    return load_table(Source(spark, source_dir), Warehouse.scratch(spark), APPLICANTS)
