"""Stage a full extract by flattening each collection into Parquet files, without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import timestamp_literal
from caseloom.model import entities
from caseloom.model.entities import Entity
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.parquet_files import (
    FILE_ORDER,
    ROWS_PER_FILE,
    read_parquet,
    write_parquet,
)
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedDocuments:
    """Flattened documents read from staging, with the ordering columns used to merge them."""

    entity: Entity
    rows: DataFrame
    document_order: tuple[str, ...]
    attribute_order: str


def stage_collections(
    source: Source,
    warehouse: Warehouse,
    collections: Sequence[str | Entity] = entities.ENTITIES,
    rows_per_file: int = ROWS_PER_FILE,
    where: Column | str | None = None,
    compression: str = "snappy",
) -> None:
    """Overwrite the staged files of the given entity collections (all five by default).

    Pass an `Entity` instead of a name to stage custom columns; see `Entity.with_column`.
    `where` is an optional filter on document fields that is pushed down to the scan.
    """
    if isinstance(collections, str):
        collections = [collections]
    selected_entities = {
        entities.get_entity(c) if isinstance(c, str) else c for c in collections
    }

    def stage(entity: Entity) -> None:
        flat = entity.flatten(source.find(entity.collection, where))
        write_parquet(
            flat,
            _staging_folder(warehouse, entity),
            rows_per_file,
            compression=compression,
        )
        report_rejected(source, warehouse, entity.collection)

    run_concurrently(
        source.spark, [partial(stage, entity) for entity in selected_entities]
    )


def report_rejected(source: Source, warehouse: Warehouse, collection: str) -> None:
    """Write a JSON export's malformed and missing-key documents to `<collection>_refused`."""
    rejected = source.refused(collection)
    if rejected is not None:
        if count := warehouse.report(f"{collection}_refused").replace(rejected).count():
            log.warning("Left out %d documents of %s", count, collection)


def read_staged_full_extract(warehouse: Warehouse, entity: Entity) -> StagedDocuments:
    """Read an entity's `stage_collections` output, which is empty if it has not been staged."""
    df = read_parquet(
        warehouse.spark, _staging_folder(warehouse, entity), entity.flat_schema
    )
    return StagedDocuments(entity, df, FILE_ORDER, "_id")


def stage_selection(
    source: Source,
    collection: str,
    folder: str,
    where: Column | str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the selected documents and fields without transformation, then read them back."""
    selection = source.find(collection, where, fields)
    write_parquet(selection, folder)
    return read_parquet(source.spark, folder, selection.schema).drop(*FILE_ORDER)


def _staging_folder(warehouse: Warehouse, entity: Entity) -> str:
    return warehouse.folder("staging", "full", entity.collection)


def _extract(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    stage_collections(Source(spark, source_dir), warehouse, [entity.collection])
    return read_staged_full_extract(warehouse, entity).rows.select(*entity.columns)


def extract_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage requests with typed dates and times, flattened location and comma-separated ids."""
    return _extract(spark, source_dir, entities.REQUESTS)


def extract_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage progress entries with their attribute counts."""
    return _extract(spark, source_dir, entities.PROGRESS)


def extract_affected_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage affected people with their address and demographics flattened into columns."""
    return _extract(spark, source_dir, entities.AFFECTED)


def extract_responsible_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the people named as responsible."""
    return _extract(spark, source_dir, entities.RESPONSIBLE)


def extract_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all applicant types with a common schema."""
    return _extract(spark, source_dir, entities.APPLICANTS)


def extract_filtered_collection(
    spark: SparkSession,
    source_dir: str,
    changed_since: datetime = datetime(2024, 7, 1),
    fields: Sequence[str] = ("numero", "estado", "lugar.nombre", "updatedAt"),
) -> DataFrame:
    """Stage the selected `fields` of requests updated at or after `changed_since`."""
    folder = Warehouse.scratch(spark).folder("staging", "selection")
    is_recent = F.col("updatedAt") >= timestamp_literal(changed_since)
    return stage_selection(
        Source(spark, source_dir), "peticions", folder, is_recent, fields
    )
