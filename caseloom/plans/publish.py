"""Publish staged documents and marts to the relational database that serves the dashboards."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseloom.model.entities import REQUESTS
from caseloom.operators.merge import effective_changes
from caseloom.plans.extract import (
    StagedDocuments,
    stage_collections,
    read_staged_full_extract,
)
from caseloom.plans.nightly import stage_readings, staged_readings
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.database import BATCH_ROWS, Database
from caseloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

URL_SETTING = "spark.caseloom.jdbc.url"


def publish_documents(
    database: Database, staged: StagedDocuments, batch_rows: int = BATCH_ROWS
) -> int:
    """Upsert staged documents into their database table and return the number of rows written.

    Spark runs the version check against the table's keys and timestamps, so the database receives
    one row per changed document, however many times it was extracted.
    """
    entity = staged.entity
    order_columns = staged.document_order
    database.ensure_table(
        entity.table, staged.rows.select(*entity.columns).schema, "_id"
    )
    existing = database.read(entity.table, "_id")
    incoming = staged.rows.select(*entity.columns, *order_columns)
    changes = effective_changes(
        existing, incoming, "_id", order_columns, entity.version
    )
    rows_written = database.merge(entity.table, changes, "_id", batch_rows)
    log.info("%d rows written to the database table %s", rows_written, entity.table)
    return rows_written


def publish_tables(
    warehouse: Warehouse, database: Database, tables: Iterable[str]
) -> None:
    """Overwrite the database copy of each given warehouse table, such as the marts."""
    for table in tables:
        rows_written = database.replace(table, warehouse.read(table))
        log.info("%d rows written to the database table %s", rows_written, table)


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database embedded in the Spark JVM, with no server or port."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise write its log into the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def load_into_database(
    spark: SparkSession, source_dir: str, url: str | None = None
) -> DataFrame:
    """Load requests from the full and nightly extracts into a database and return the table.

    Connects to `url`, falling back to `spark.caseloom.jdbc.url` and then an in-memory database.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    database = Database(spark, url) if url else create_in_memory_database(spark)
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)

    def load_full_extract() -> None:
        stage_collections(source, warehouse, [REQUESTS.collection])
        publish_documents(database, read_staged_full_extract(warehouse, REQUESTS))

    stage_nightly_extracts = partial(
        stage_readings, source.read("relecturas"), warehouse, [REQUESTS]
    )
    run_concurrently(spark, [load_full_extract, stage_nightly_extracts])
    publish_documents(database, staged_readings(warehouse, REQUESTS))
    return database.read(REQUESTS.table, "_id").select(*REQUESTS.columns)
