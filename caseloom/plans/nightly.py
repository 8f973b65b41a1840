"""Validate, flatten and stage the raw JSON documents delivered in nightly batches.

A reading is a row of `seq` (sequence number), `corrida` (batch date), `coleccion` and `doc`.
Rows with the same `seq` are duplicates of one reading.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseloom.functions.documents import decode_field
from caseloom.model.entities import ENTITIES, Entity
from caseloom.model.schemas import INTEGER_TEXT_FIELDS, SCHEMAS, TEXT
from caseloom.operators.documents import decode_documents, parse_documents
from caseloom.plans.extract import StagedDocuments
from caseloom.session import run_concurrently
from caseloom.sources import files
from caseloom.sources.collections import Source
from caseloom.sources.parquet_files import FILE_ORDER, read_parquet, write_parquet
from caseloom.sources.scratch import COMPRESSION_OPTIONS, materialize
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

ACCEPTED, UNREADABLE = "accepted", "unreadable"
KEYLESS = "keyless"
UNKNOWN_COLLECTION = "unknown_collection"

_COLLECTIONS = [entity.collection for entity in ENTITIES]
_OTHER = "other"
_READINGS_SCHEMA = SCHEMAS["relecturas"]
_QUARANTINE_SCHEMA = StructType([*_READINGS_SCHEMA, StructField("reason", TEXT)])


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, recording how many times each was delivered in `copies`."""
    return readings.groupBy(*readings.columns).agg(F.count("*").alias("copies"))


def split_by_night(readings: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return (batch date, readings) pairs in date order."""
    batch_dates = sorted(
        batch_date for (batch_date,) in readings.select("corrida").distinct().collect()
    )
    return [
        (batch_date, readings.filter(F.col("corrida") == batch_date))
        for batch_date in batch_dates
    ]


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add `parsed`, `document_id` and a validation `verdict`. Supports streaming DataFrames."""
    parsed = parse_documents(readings).withColumn(
        "document_id", decode_field(F.col("parsed"), StructField("_id", TEXT))
    )
    verdict = (
        F.when(F.col("parsed").isNull(), UNREADABLE)
        .when(F.col("document_id").isNull(), KEYLESS)
        .when(F.col("coleccion").isin(_COLLECTIONS), ACCEPTED)
        .otherwise(UNKNOWN_COLLECTION)
    )
    return parsed.withColumn("verdict", verdict)


def decode_entity_documents(readings: DataFrame, entity: Entity) -> DataFrame:
    """Decode an entity's valid documents into its declared schema, keeping `seq` and `corrida`."""
    parsed = parse_documents(readings.filter(F.col("coleccion") == entity.collection))
    passthrough_columns = ["seq", "corrida"]
    documents = decode_documents(
        parsed, entity.schema, passthrough_columns, integer_text=INTEGER_TEXT_FIELDS
    )
    return documents.filter(F.col("_id").isNotNull())


def stage_readings(
    readings: DataFrame, warehouse: Warehouse, entities: Sequence[Entity] | None = None
) -> DataFrame:
    """Stage valid documents by collection and batch date, quarantine the rest, and report counts.

    Only the partitions of the delivered batch dates are overwritten. If `entities` is given,
    readings of other collections are ignored and their partitions are left unchanged. Returns one
    row of counts per collection and batch date.
    """
    groups = (
        [entity.collection for entity in entities]
        if entities
        else [*_COLLECTIONS, _OTHER]
    )
    if entities:
        readings = readings.filter(F.col("coleccion").isin(groups))
    group = F.when(F.col("coleccion").isin(_COLLECTIONS), F.col("coleccion")).otherwise(
        _OTHER
    )
    classified = (
        classify_readings(deduplicate_readings(readings))
        .drop("parsed")
        .withColumn("group", group)
    )
    classified = materialize(
        classified, "readings", partition_by=["group"], options=COMPRESSION_OPTIONS
    )
    is_accepted = F.col("verdict") == ACCEPTED

    def stage(entity: Entity) -> None:
        entity_readings = classified.filter(
            is_accepted & (F.col("group") == entity.collection)
        )
        flat = entity.flatten(decode_entity_documents(entity_readings, entity))
        write_parquet(
            flat, _staged_folder(warehouse, entity.collection), partition_by=["corrida"]
        )

    def quarantine() -> None:
        rejected = classified.filter(~is_accepted).withColumnRenamed(
            "verdict", "reason"
        )
        rejected = rejected.select(*_QUARANTINE_SCHEMA.names, "group")
        write_parquet(
            rejected, _quarantine_folder(warehouse), partition_by=["group", "corrida"]
        )

    def write_report() -> DataFrame:
        return warehouse.report("staged_readings").replace(_count_outcomes(classified))

    def count_by_partition() -> dict[tuple[str, date, bool], int]:
        counts = classified.groupBy("group", "corrida", is_accepted).count().collect()
        return {tuple(row[:3]): row["count"] for row in counts}

    jobs = [
        write_report,
        count_by_partition,
        quarantine,
        *[partial(stage, e) for e in entities or ENTITIES],
    ]
    report, partition_counts, *_ = run_concurrently(warehouse.spark, jobs)
    _clear_stale_partitions(warehouse, groups, partition_counts)
    for (group_name, batch_date, is_valid), count in sorted(partition_counts.items()):
        if not is_valid:
            log.warning(
                "Set aside %d documents of %s read on %s", count, group_name, batch_date
            )
    return report


def staged_readings(
    warehouse: Warehouse, entity: Entity, date_filter: Column | None = None
) -> StagedDocuments:
    """Read an entity's staged nightly documents, with an optional `date_filter` on `corrida`."""
    schema = StructType(
        [*entity.flat_schema, _READINGS_SCHEMA["seq"], _READINGS_SCHEMA["corrida"]]
    )
    df = read_parquet(
        warehouse.spark, _staged_folder(warehouse, entity.collection), schema
    )
    return StagedDocuments(
        entity, df if date_filter is None else df.filter(date_filter), ("seq",), "seq"
    )


def read_quarantined_readings(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined readings with their raw text and rejection `reason`."""
    return read_parquet(
        warehouse.spark, _quarantine_folder(warehouse), _QUARANTINE_SCHEMA
    ).drop(*FILE_ORDER)


def _count_outcomes(classified: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    return classified.groupBy("coleccion", "corrida").agg(
        F.sum("copies").alias("delivered"),
        (F.sum("copies") - F.count("*")).alias("repeats"),
        F.count_if(verdict == UNREADABLE).alias("unreadable"),
        F.count_if(verdict.isin(KEYLESS, UNKNOWN_COLLECTION)).alias("rejected"),
        F.count_if(verdict == ACCEPTED).alias("staged"),
        F.count_distinct(F.when(verdict == ACCEPTED, F.col("document_id"))).alias(
            "distinct_ids"
        ),
    )


def _clear_stale_partitions(
    warehouse: Warehouse,
    groups: Sequence[str],
    partition_counts: dict[tuple[str, date, bool], int],
) -> None:
    """Clear the delivered dates' partitions that got no rows, since a partitioned write skips them."""
    empty_df = files.empty_dataframe(
        warehouse.spark, StructType([_READINGS_SCHEMA["seq"]])
    )
    for batch_date in {batch_date for _, batch_date, _ in partition_counts}:
        for group in groups:
            base_folders = {
                True: _staged_folder(warehouse, group),
                False: files.join_path(_quarantine_folder(warehouse), f"group={group}"),
            }
            for is_valid, base_folder in base_folders.items():
                folder = files.join_path(base_folder, f"corrida={batch_date}")
                if (
                    group,
                    batch_date,
                    is_valid,
                ) not in partition_counts and files.exists(warehouse.spark, folder):
                    write_parquet(empty_df, folder)


def _staged_folder(warehouse: Warehouse, collection: str) -> str:
    return warehouse.folder("staging", "nightly", collection)


def _quarantine_folder(warehouse: Warehouse) -> str:
    return warehouse.folder("staging", "set_aside")


def stage_nightly_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw nightly documents and return counts of delivered rows by outcome."""
    return stage_readings(
        Source(spark, source_dir).read("relecturas"), Warehouse.scratch(spark)
    )
