"""Streaming jobs that land raw documents exactly once and upsert them into entity tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseloom.functions.nulls import not_null
from caseloom.model.entities import REQUESTS, Entity
from caseloom.model.schemas import DAY, LONG, TEXT, record
from caseloom.operators.merge import effective_changes
from caseloom.plans.nightly import ACCEPTED, decode_entity_documents, classify_readings
from caseloom.sources.collections import Source
from caseloom.sources.parquet_files import FILE_ORDER, read_parquet, write_parquet
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse
from caseloom.streaming.replay import backfill
from caseloom.streaming.sinks import LiveTable, batch_label, with_state

QUARANTINE = "quarantine"
_LANDED_SCHEMA = record(
    seq=LONG,
    coleccion=TEXT,
    doc=TEXT,
    document_id=TEXT,
    verdict=TEXT,
    route=TEXT,
    corrida=DAY,
)


def land_documents(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Write deduplicated readings to `landing/route=<collection or quarantine>/corrida=<run date>`.

    Duplicates can arrive at any time, so the state keeps a count per `seq` indefinitely. A reading
    is new if the current batch contains all of its occurrences so far. Each batch writes to its
    own partitions, which are overwritten if the batch is retried after a restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy("seq").agg(
            (F.count_if(F.col("so_far").isNull()) == F.max("so_far")).alias("is_new"),
            F.max(F.struct("corrida", "coleccion", "doc")).alias("reading"),
        )
        classified_df = classify_readings(
            deduplicated_df.filter("is_new").select("seq", "reading.*")
        )
        route = F.when(F.col("verdict") == ACCEPTED, F.col("coleccion")).otherwise(
            QUARANTINE
        )
        routed_df = classified_df.withColumn("route", route).select(
            _LANDED_SCHEMA.names
        )
        output_df = routed_df.withColumn("batch", F.lit(batch_id))
        partition_columns = ["route", "corrida", "batch"]
        write_parquet(
            output_df, warehouse.folder("landing"), partition_by=partition_columns
        )

    seq_counts_df = readings.groupBy("seq").agg(F.count("*").alias("so_far"))
    return with_state(readings, seq_counts_df, warehouse, "landing", write_batch)


def read_landed_documents(warehouse: Warehouse) -> DataFrame:
    """Read all landed and quarantined documents."""
    return read_parquet(
        warehouse.spark, warehouse.folder("landing"), _LANDED_SCHEMA
    ).drop(*FILE_ORDER)


def live_table(warehouse: Warehouse, entity: Entity) -> LiveTable:
    """Return the table maintained by `upsert_documents`."""
    return LiveTable(warehouse.table(f"{entity.table}_en_vivo"), ["_id"])


def upsert_documents(
    readings: DataFrame, first_rows: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Seed `live_table` with `first_rows` and upsert all readings into it in `seq` order.

    Because of the version check, a late reading can make any other reading of its document the
    effective one, though it never restores a replaced initial row. The state therefore keeps each
    document's initial version and distinct readings, and each batch recomputes the documents it
    affects. Invalid documents are appended to the `<table>_skipped` report.
    """
    target = live_table(warehouse, entity)
    skipped_report = warehouse.report(f"{entity.table}_skipped")
    target.start_with(first_rows.select(*entity.columns))
    seed_table = warehouse.table(f"{entity.table}_sellos")
    versions_df = seed_table.replace(
        first_rows.select("_id", *filter(None, [entity.version])), "seed"
    )
    versions_df = readings.sparkSession.readStream.schema(versions_df.schema).parquet(
        *seed_table.folders()
    )

    collection_df = readings.filter(F.col("coleccion") == entity.collection)
    reading = F.struct(*entity.columns, "seq").alias("reading")
    incoming_df = entity.flatten(decode_entity_documents(collection_df, entity)).select(
        "_id", reading
    )
    state_df = (
        versions_df.select("_id", F.struct("*").alias("first"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("_id")
        .agg(F.max("first").alias("first"), F.collect_set("reading").alias("readings"))
        .filter(F.size("readings") > 0)
    )
    invalid_df = classify_readings(collection_df).filter(F.col("verdict") != ACCEPTED)
    invalid_df = invalid_df.select("seq", "corrida", "doc", "verdict")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "batch")
        rejected_df = batch_df.filter(not_null("verdict")).select(invalid_df.columns)
        skipped_report.append(rejected_df, batch_label(batch_id))
        initial_df = batch_df.filter(not_null("first")).select("first.*")
        history_df = batch_df.select(F.inline("readings"))
        target.update(
            effective_changes(initial_df, history_df, "_id", ["seq"], entity.version),
            batch_id,
        )

    return with_state(invalid_df, state_df, warehouse, entity.table, upsert_batch)


def stream_document_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw document stream and return every reading with its validation result."""
    warehouse = Warehouse.scratch(spark)
    job = partial(land_documents, warehouse=warehouse)
    backfill(Source(spark, source_dir), ["relecturas"], job)
    landed_df = read_landed_documents(warehouse)
    return landed_df.select("seq", "coleccion", "corrida", "document_id", "verdict")


def stream_request_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the request table built by streaming upserts; the result matches the nightly load."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df = source.rows(REQUESTS)
    job = partial(
        upsert_documents, first_rows=initial_df, warehouse=warehouse, entity=REQUESTS
    )
    backfill(source, ["relecturas"], job)
    return live_table(warehouse, REQUESTS).read()
