"""Normalize the attributes embedded in requests and progress entries into separate tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import leading_date
from caseloom.functions.nulls import not_null
from caseloom.model.entities import PROGRESS, REQUESTS, Entity
from caseloom.operators.reshape import unnest
from caseloom.plans.extract import (
    StagedDocuments,
    stage_collections,
    read_staged_full_extract,
)
from caseloom.plans.load import merge_into, report_submitted
from caseloom.plans.nightly import (
    decode_entity_documents,
    stage_readings,
    staged_readings,
)
from caseloom.session import run_concurrently
from caseloom.sources.collections import Source
from caseloom.sources.tables import Table, Warehouse

VALUE_COLUMNS = ("tipometadato_id", "detalle", "fecha")
REQUIRED_COLUMNS = ("_id", "tipometadato_id")
_ELEMENT_FIELDS = {
    "_id": "_id",
    "tipometadato_id": "tipo",
    "detalle": "detalle",
    "fecha": "fecha",
}


def unnest_attributes(
    documents: DataFrame,
    parent_columns: Sequence[Column | str],
    columns: Sequence[str] = VALUE_COLUMNS,
    pad_empty: bool = False,
) -> DataFrame:
    """Explode `metadatos` into rows of `parent_columns`, `ordinal` and the element's `columns`.

    Zipping the selected fields, rather than exploding whole elements, lets Spark prune the other
    fields from the scan.
    """
    fields = [
        F.col(f"metadatos.{_ELEMENT_FIELDS[name]}").alias(name) for name in columns
    ]
    unnested = unnest(
        documents, F.arrays_zip(*fields), parent_columns, pad_empty=pad_empty
    )
    flat = unnested.select(*unnested.columns[:-1], "element.*")
    return (
        flat.withColumn("fecha", leading_date(F.col("fecha")))
        if "fecha" in columns
        else flat
    )


def merge_attributes(
    warehouse: Warehouse, staged: StagedDocuments, label: str = ""
) -> int:
    """Upsert the staged documents' attributes by attribute `_id` and return the submitted count.

    The parent id is insert-only, so it comes from the first document containing the attribute;
    type, detail and date come from the latest. Attributes missing an id or a type are written to
    the `<table>_rejected` report.
    """
    target = staged.entity.attributes
    table = warehouse.table(target.table)
    parent_columns = [
        F.col("_id").alias(target.owner),
        F.col(staged.attribute_order).alias("reading"),
        "source_file",
    ]
    elements = unnest_attributes(staged.rows, parent_columns, ["_id", *VALUE_COLUMNS])
    is_valid = not_null(*REQUIRED_COLUMNS)

    def merge() -> None:
        order_by = ["reading", "ordinal"]
        incoming = elements.filter(is_valid).select(
            "_id", target.owner, *VALUE_COLUMNS, *order_by
        )
        merge_into(table, incoming, order_by, label, insert_only=[target.owner])

    def write_rejected() -> None:
        rejected = elements.filter(~is_valid).select(
            target.owner, "ordinal", "_id", *VALUE_COLUMNS
        )
        report = warehouse.report(f"{target.table}_rejected")
        report.append(
            rejected.subtract(report.read()) if report.exists() else rejected.distinct()
        )

    write_report = partial(
        report_submitted, warehouse, target.table, elements.filter(is_valid)
    )
    return run_concurrently(warehouse.spark, [write_report, merge, write_rejected])[0]


def append_attributes(
    table: Table, documents: DataFrame, parent_key: str, label: str = ""
) -> None:
    """Append all attributes of `documents` to an unkeyed table, without validating or merging."""
    elements = unnest_attributes(documents, [F.col("_id").alias(parent_key)])
    table.append(elements.select(parent_key, *VALUE_COLUMNS), label)


def _load_attributes(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)

    def load_full_extract() -> None:
        stage_collections(source, warehouse, [entity.collection])
        merge_attributes(warehouse, read_staged_full_extract(warehouse, entity), "full")

    stage_nightly = partial(
        stage_readings, source.read("relecturas"), warehouse, [entity]
    )
    run_concurrently(spark, [load_full_extract, stage_nightly])
    merge_attributes(warehouse, staged_readings(warehouse, entity), "nightly")
    return warehouse.read(entity.attributes.table)


def load_request_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the request attributes table from the full extract and all nightly batches."""
    return _load_attributes(spark, source_dir, REQUESTS)


def load_progress_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the progress attributes table from the full extract and all nightly batches."""
    return _load_attributes(spark, source_dir, PROGRESS)


def append_progress_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an append-only log of all delivered progress attributes, including duplicates."""
    source = Source(spark, source_dir)
    table = Warehouse.scratch(spark).table("metadatos_leidos")
    append_attributes(table, source.read("avances"), "avance_id", "full")
    nightly_documents = decode_entity_documents(source.read("relecturas"), PROGRESS)
    append_attributes(table, nightly_documents, "avance_id", "nightly")
    return table.read()
