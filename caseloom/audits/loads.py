"""Load audits: upsert outcomes, row counts and source-to-warehouse reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.documents import decode_field
from caseloom.functions.nulls import not_null
from caseloom.marts import benefits, demographics, interventions
from caseloom.marts.activity import filter_by_attribute_type, activity_from_tables
from caseloom.model.entities import (
    AFFECTED,
    ENTITIES,
    PROGRESS,
    REQUESTS,
    VERSION_COLUMN,
    Entity,
)
from caseloom.model.vocabulary import REMINDER_EVENT, REPORT_EVENT
from caseloom.operators.lookup import semi_join
from caseloom.operators.merge import upsert
from caseloom.operators.reshape import stack_structs
from caseloom.operators.sequences import SkewAwareWindow, with_group_totals
from caseloom.operators.skew import reusable, salted_join
from caseloom.plans.attributes import REQUIRED_COLUMNS, unnest_attributes
from caseloom.plans.deletions import find_deletions
from caseloom.plans.extract import StagedDocuments
from caseloom.plans.load import load_table
from caseloom.plans.nightly import (
    ACCEPTED,
    decode_entity_documents,
    staged_readings,
    classify_readings,
)
from caseloom.plans.refresh import (
    MARTS,
    REQUEST_ID_COLUMNS,
    refresh_warehouse,
    stage_documents,
)
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

OUTCOMES = ("inserted", "blocked", "unchanged", "advanced", "rolled_back")
RECONCILED_COLUMNS = (
    "estado_id",
    "area_id",
    "canal_id",
    "subtipo_id",
    "usuario_id",
    "urgencia",
    "lugar",
    "afectadas_ids",
    "responsables_ids",
)


def count_upsert_outcomes(
    collections: Mapping[str, DataFrame], raw_documents: DataFrame
) -> DataFrame:
    """Count the documents with each of the `OUTCOMES`, per collection and nightly run.

    Each incoming `updatedAt` is compared with the previous non-null value for the same id. If an
    id's first `updatedAt` is null, its row is never updated.
    """
    updated_at = decode_field(F.col("parsed"), REQUESTS.schema["updatedAt"])
    nightly_versions = (
        classify_readings(
            raw_documents.filter(F.col("coleccion").isin(list(collections)))
        )
        .filter(F.col("verdict") == ACCEPTED)
        .select(
            "coleccion", F.col("document_id").alias("_id"), updated_at, "seq", "corrida"
        )
        .distinct()
    )
    initial_versions = [
        documents.select(F.lit(name).alias("coleccion"), "_id", "updatedAt")
        for name, documents in collections.items()
    ]
    versions = reusable(nightly_versions, "stamps").unionByName(
        reduce(DataFrame.unionByName, initial_versions), allowMissingColumns=True
    )
    incoming_ts = F.col("updatedAt")
    stored_ts = F.col("stored")
    is_first = F.col("earlier") == 0
    version_window = (
        SkewAwareWindow.of(versions, ["coleccion", "_id"], ["seq"])
        .look_back(last={"stored": incoming_ts}, total={"earlier": F.lit(1)})
        .look_back(last={"frozen": F.when(is_first, incoming_ts.isNull())})
    )
    outcome = (
        F.when(is_first, "inserted")
        .when(F.col("frozen") | incoming_ts.isNull(), "blocked")
        .when(incoming_ts == stored_ts, "unchanged")
        .when(incoming_ts > stored_ts, "advanced")
        .otherwise("rolled_back")
    )
    counts = [F.count_if(outcome == name).alias(name) for name in OUTCOMES]
    submitted = version_window.rows().filter(F.col("seq").isNotNull())
    return submitted.groupBy("coleccion", "corrida").agg(
        F.count("*").alias("submitted"), *counts
    )


def find_stale_values(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compare stored requests to their latest flattened source row and explain each mismatch."""
    compare_cols = ["_id", VERSION_COLUMN, *RECONCILED_COLUMNS]
    latest = upsert(None, source_df.select(*compare_cols, "seq"), "_id", ["seq"])
    joined = stored_df.select(compare_cols).join(
        latest.select("_id", F.struct("*").alias("last")), "_id"
    )
    reason = (
        F.when(F.col(VERSION_COLUMN).isNull(), "stored_stamp_null")
        .when(F.col("last")[VERSION_COLUMN].isNull(), "source_stamp_null")
        .otherwise("same_stamp")
    )
    value_pairs = {
        name: F.struct(
            F.col(name).alias("stored_value"), F.col("last")[name].alias("source_value")
        )
        for name in RECONCILED_COLUMNS
    }
    return (
        joined.select(
            "_id", reason.alias("reason"), stack_structs("campo", value_pairs)
        )
        .filter(~F.col("stored_value").eqNullSafe(F.col("source_value")))
        .select("_id", "campo", "stored_value", "source_value", "reason")
    )


def count_mart_rows(deletions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the `mart_rows` in each `mart` derived from each deleted document (`coleccion`, `_id`).

    The marts store request and affected-person ids, but not entry ids. Entry rows are therefore
    counted at each mart's grain: per attribute and linked person, per follow-up and per requested
    benefit.
    """
    deletions, read = materialize(deletions, "deletions"), warehouse.read

    def filter_by_existing_request(table: str, df: DataFrame) -> DataFrame:
        """Keep rows whose request is in `table`. `df` is small, so the table is filtered first."""
        key = REQUEST_ID_COLUMNS[table]
        matched_ids = semi_join(
            read(table).select(key), key, df, "solicitud_id"
        ).distinct()
        return semi_join(df, "solicitud_id", materialize(matched_ids, "held"), key)

    def count_per_deletion(
        entity: Entity, mart: str, df: DataFrame, key: str, weight_col: str = ""
    ) -> DataFrame:
        deleted = deletions.filter(F.col("coleccion") == entity.collection)
        row_count = (F.sum(weight_col) if weight_col else F.count("*")).alias(
            "mart_rows"
        )
        counts_by_id = (
            semi_join(df, key, deleted).groupBy(F.col(key).alias("_id")).agg(row_count)
        )
        return deleted.join(counts_by_id, "_id").select(
            *deleted.columns, F.lit(mart).alias("mart"), "mart_rows"
        )

    deleted_entries = deletions.filter(F.col("coleccion") == PROGRESS.collection)
    attributes = semi_join(
        read(PROGRESS.attributes.table), "avance_id", deleted_entries
    )
    activity = activity_from_tables(
        warehouse.table(PROGRESS.table).read_keys(deleted_entries, "_id"), attributes
    )
    activity = filter_by_existing_request(
        REQUESTS.table, materialize(activity, "steps")
    )
    people = semi_join(read(AFFECTED.table), "solicitud_id", activity, "solicitud_id")
    people = people.groupBy("solicitud_id").agg(F.count("*").alias("people"))
    activity_with_people = salted_join(activity, people, "solicitud_id")
    events = filter_by_attribute_type(
        activity, read, F.col("type_name").isin(REMINDER_EVENT, REPORT_EVENT)
    )
    events = filter_by_existing_request(interventions.TABLE, events)
    requested_benefits = filter_by_attribute_type(
        activity, read, benefits.is_benefit()
    ).dropDuplicates(["avance_id", "detalle"])
    requested_benefits = filter_by_existing_request(benefits.TABLE, requested_benefits)
    counts = [
        *[
            count_per_deletion(REQUESTS, mart, read(mart), REQUEST_ID_COLUMNS[mart])
            for mart in MARTS
        ],
        count_per_deletion(
            AFFECTED, demographics.TABLE, read(demographics.TABLE), "id_afectada"
        ),
        count_per_deletion(
            PROGRESS,
            demographics.TABLE,
            activity_with_people,
            "avance_id",
            weight_col="people",
        ),
        count_per_deletion(PROGRESS, interventions.TABLE, events, "avance_id"),
        count_per_deletion(PROGRESS, benefits.TABLE, requested_benefits, "avance_id"),
    ]
    return reduce(DataFrame.unionByName, counts)


def find_shared_attributes(entries: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return attribute ids shared by multiple entries across the full extract and nightly runs.

    The attribute table stores one row per id, linked to the first entry in merge order
    (`kept_under`) and holding the values of the last (`values_from`).
    """
    all_entries = entries.unionByName(
        decode_entity_documents(raw_documents, PROGRESS), allowMissingColumns=True
    )
    merge_order = F.struct("seq", F.col("_id").alias("avance_id")).alias("place")
    return (
        unnest_attributes(all_entries, [merge_order], REQUIRED_COLUMNS)
        .filter(not_null(*REQUIRED_COLUMNS))
        .groupBy("_id", "place.avance_id")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .groupBy("_id")
        .agg(
            F.min("first")["avance_id"].alias("kept_under"),
            F.max("last")["avance_id"].alias("values_from"),
            F.count("*").alias("entries"),
        )
        .filter(F.col("entries") > 1)
    )


def count_submitted_rows(staged: Sequence[StagedDocuments]) -> DataFrame:
    """Count staged rows per target table (`tabla`) and `source_file`, with each table's total."""
    tables = {batch.entity.table: batch.rows for batch in staged}
    for batch in staged:
        if batch.entity.attributes:
            attributes = unnest_attributes(
                batch.rows, ["source_file"], REQUIRED_COLUMNS
            )
            tables[batch.entity.attributes.table] = attributes.filter(
                not_null(*REQUIRED_COLUMNS)
            )
    tagged_dfs = [
        tables[name].select(F.lit(name).alias("tabla"), "source_file")
        for name in tables
    ]
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("tabla", "source_file")
    counts = counts.agg(F.count("*").alias("submitted"))
    return with_group_totals(
        counts, ["tabla"], ["source_file"], table_total=F.col("submitted")
    )


def load_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the documents inserted, updated, rolled back or skipped in each nightly run."""
    source = Source(spark, source_dir)
    versioned_collections = {
        e.collection: source.read(e.collection) for e in ENTITIES if e.version
    }
    return count_upsert_outcomes(versioned_collections, source.read("relecturas"))


def reconcile_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the requests, then list the stored values that differ from the source."""
    warehouse = Warehouse.scratch(spark)
    stored_df = load_table(Source(spark, source_dir), warehouse, REQUESTS)
    return find_stale_values(stored_df, staged_readings(warehouse, REQUESTS).rows)


def deleted_documents_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows remaining in each mart for documents deleted from the source."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    raw_documents = source.read("relecturas")
    refresh_warehouse(source, warehouse, "first")
    refresh_warehouse(source, warehouse, "later", raw_documents, incremental=True)
    return count_mart_rows(find_deletions(raw_documents), warehouse)


def shared_attribute_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find attribute ids duplicated across entries, which the upsert collapses into one row."""
    source = Source(spark, source_dir)
    return find_shared_attributes(source.read("avances"), source.read("relecturas"))


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all five collections and count the rows per source file and target table."""
    staged = stage_documents(
        Source(spark, source_dir), Warehouse.scratch(spark), readings=None
    )
    return count_submitted_rows(staged)
