"""Incrementally extract and merge the documents that have changed since the last load.

Each run's high watermark is the table's latest version timestamp. Older documents are assumed to
be loaded already. This avoids staging the full collection, but misses backdated documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.model.entities import REQUESTS, Entity
from caseloom.plans.extract import StagedDocuments
from caseloom.plans.load import merge_into, report_submitted
from caseloom.plans.nightly import decode_entity_documents, split_by_night
from caseloom.sources.collections import Source, apply_filter
from caseloom.sources.parquet_files import read_parquet, write_parquet
from caseloom.sources.tables import Warehouse


def extract_readings(
    readings: DataFrame, entity: Entity, predicate: Column | str, staging_dir: str
) -> StagedDocuments:
    """Filter an entity's documents by `predicate`, deduplicate on `seq`, flatten and stage them."""
    documents = apply_filter(
        decode_entity_documents(readings, entity), predicate
    ).dropDuplicates(["seq"])
    flattened = entity.flatten(documents)
    write_parquet(flattened, staging_dir)
    return StagedDocuments(
        entity,
        read_parquet(readings.sparkSession, staging_dir, flattened.schema),
        ("seq",),
        "seq",
    )


def sync_nights(readings: DataFrame, warehouse: Warehouse, entity: Entity) -> None:
    """Merge each nightly batch's changed documents into the entity's table, in run date order.

    Inserted and updated rows get the run date as `loaded_on`. Batches already merged by an
    interrupted run are skipped. The `<table>_<run_date>_files` report counts rows per staged file.
    """
    if not entity.version:
        raise ValueError(f"The documents of {entity.collection} carry no version stamp")
    table = warehouse.table(entity.table)
    version_column = F.col(entity.columns[entity.version])
    for run_date, batch in split_by_night(readings):
        label = f"sync-{run_date}"
        if table.has(label):
            continue
        [watermark] = table.read().agg(F.max(entity.version).cast("string")).first()
        is_changed = F.coalesce(
            version_column >= F.lit(watermark).cast("timestamp_ntz"), F.lit(True)
        )
        staging_dir = warehouse.folder(
            "staging", "changed", entity.collection, str(run_date)
        )
        staged = extract_readings(batch, entity, is_changed, staging_dir).rows
        report_submitted(warehouse, f"{entity.table}_{run_date}", staged)
        incoming = staged.select(
            *entity.stored_columns, F.col("corrida").alias("loaded_on"), "seq"
        )
        merge_into(table, incoming, ["seq"], label, entity.version)


def sync_changed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the request table, sync it incrementally from the nightly extracts and return it."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_rows = source.rows(REQUESTS).withColumn(
        "loaded_on", F.lit(None).cast("date")
    )
    warehouse.table(REQUESTS.table).replace(initial_rows, "seed")
    sync_nights(source.read("relecturas"), warehouse, REQUESTS)
    return warehouse.read(REQUESTS.table).select(*REQUESTS.columns, "loaded_on")
