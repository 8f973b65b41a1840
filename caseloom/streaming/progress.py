"""Live tables maintained from the stream of progress entries.

Entries arrive months late and some are dated years ahead, so a watermark would drop valid records.
No watermark is set. Instead, each key's state is a few order-independent aggregates, which are
partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caseloom.functions.dates import day_of, seconds_interval, seconds_between
from caseloom.functions.nulls import not_null
from caseloom.functions.text import count_elements
from caseloom.marts import interventions
from caseloom.marts.activity import activity_from_documents, filter_by_attribute_type
from caseloom.marts.benefits import (
    filter_benefit_requests,
    is_benefit,
    is_result,
    result_type,
)
from caseloom.model import vocabulary as names
from caseloom.model.dimensions import Dimensions
from caseloom.operators.lookup import look_up
from caseloom.operators.skew import broadcast_if_small, salted_join
from caseloom.plans.requests import first_entry_order
from caseloom.sources.collections import Source
from caseloom.sources.files import empty_dataframe
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse
from caseloom.streaming.replay import backfill
from caseloom.streaming.sinks import (
    LiveTable,
    append_to_table,
    batch_label,
    update_live_table,
    with_state,
)

# Each live table's name and key columns.
DAILY_ACTIVITY = "actividad_diaria", ("calendar_day", "area_id")
REQUEST_STATUS = "estado_solicitudes", ("solicitud_id",)
BENEFIT_RESULTS = "resultados_beneficios", ("solicitud_id", "pedido")
FOLLOW_UP_FEED = "seguimientos_poblacion"
TIMELY_FOLLOW_UPS = "seguimientos_urgentes"
PENDING_ENTRIES = "avances_sin_solicitud"


def count_daily_activity(
    entries: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain entry and attribute counts per day and author's area."""
    entries_with_area = look_up(
        entries.filter(not_null("fecha")), "usuario", users, {"area_id": "area"}
    )
    counts = entries_with_area.groupBy(
        day_of("fecha").alias("calendar_day"), "area_id"
    ).agg(
        F.count("*").alias("entries"),
        F.sum(count_elements(F.col("metadatos"))).alias("elements"),
        F.min("fecha").alias("first_at"),
        F.max("fecha").alias("last_at"),
    )
    return update_live_table(counts, warehouse, *DAILY_ACTIVITY)


def track_request_status(entries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each request's creator (from its first entry) and status (from its latest entry)."""
    status = (
        entries.filter(not_null("peticion"))
        .groupBy(F.col("peticion").alias("solicitud_id"))
        .agg(
            F.count("*").alias("entries"),
            F.min_by("usuario", first_entry_order()).alias("creator_id"),
            F.max(F.struct("fecha", "_id", "estado")).alias("latest"),
        )
    )
    latest_fields = {
        "last_avance_id": "_id",
        "estado_id": "estado",
        "last_fecha": "fecha",
    }
    status = status.withColumns(
        {name: F.col("latest")[field] for name, field in latest_fields.items()}
    )
    return update_live_table(status.drop("latest"), warehouse, *REQUEST_STATUS)


def track_benefit_results(
    entries: DataFrame,
    requests: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    parent_areas: Sequence[str] = names.BENEFIT_PARENT_AREAS,
) -> DataStreamWriter:
    """Track each benefit's outcome, whether the benefit or its result arrives first.

    Both are keyed by request and result type name, so they share one state row and no stream-stream
    join is needed. A null benefit shares its state row with the benefit named 'N/A'.
    """
    type_name = F.col("type_name")
    detail = F.col("detalle")
    result_key = (
        F.when(is_benefit(), result_type(detail)).otherwise(type_name).alias("slot")
    )
    benefit_state = (
        filter_by_attribute_type(
            activity_from_documents(entries), dimensions, is_benefit() | is_result()
        )
        .groupBy("solicitud_id", result_key)
        .agg(
            F.max(F.when(is_benefit(), detail)).alias("named"),
            F.bool_or(is_benefit() & detail.isNull()).alias("unnamed"),
            F.max(F.when(is_result(), type_name)).alias("tipo_resultado"),
            F.max(F.when(is_result(), detail)).alias("resultado"),
        )
    )
    benefit_requests = broadcast_if_small(
        materialize(filter_benefit_requests(requests, parent_areas), "requests")
    )

    def build_outcomes(updates: DataFrame) -> DataFrame:
        benefit_names = F.array_compact(F.array("named"))
        requested = F.when(
            F.col("unnamed"), F.concat(benefit_names, F.array(F.lit(None)))
        ).otherwise(benefit_names)
        return updates.join(benefit_requests, "solicitud_id").select(
            "solicitud_id",
            F.explode(requested).alias("pedido"),
            "tipo_resultado",
            "resultado",
        )

    return update_live_table(
        benefit_state, warehouse, *BENEFIT_RESULTS, finish=build_outcomes
    )


def feed_follow_ups(
    entries: DataFrame,
    requests: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    area: str = names.INTERVENTION_AREA,
    cutoff: date = names.INTERVENTION_CUTOFF,
) -> DataStreamWriter:
    """Append the interventions mart's follow-up events, carrying details over, as entries arrive."""
    tracked_requests = interventions.filter_tracked_requests(requests, area, cutoff)
    tracked_requests = materialize(
        tracked_requests.select("_id", "tipo", "subtipo"), "requests"
    )

    def build_events(batch: DataFrame) -> DataFrame:
        activity = activity_from_documents(batch)
        events = interventions.build_follow_up_events(
            tracked_requests, activity, dimensions, carry_detail=True
        )
        enriched = interventions.with_user_name(events, dimensions)
        return enriched.select("avance_id", "ordinal", *interventions.COLUMNS)

    return append_to_table(entries, warehouse, FOLLOW_UP_FEED, finish=build_events)


def pair_timely_follow_ups(
    requests: DataFrame, entries: DataFrame, warehouse: Warehouse, hours: int = 48
) -> DataStreamWriter:
    """Append each entry dated within `hours` after its urgent request, in either arrival order.

    The state has one small row per request. An entry is joined in the batch it arrives in. If its
    request has not arrived yet, the entry is buffered in the `PENDING_ENTRIES` table until it does.
    """
    opened_at = F.when(F.lower("urgencia") == "alta", F.col("fechaIngreso")).alias(
        "opened"
    )
    request_struct = F.struct(F.col("area").alias("area_id"), opened_at).alias(
        "request"
    )
    id_renames = {
        "_id": "avance_id",
        "peticion": "solicitud_id",
        "usuario": "usuario_id",
    }
    valid_entries = entries.filter(not_null("peticion", "fecha")).select(
        *id_renames, "fecha"
    )
    valid_entries = valid_entries.withColumnsRenamed(id_renames)
    request_state = (
        requests.select(F.col("_id").alias("solicitud_id"), request_struct)
        .unionByName(valid_entries.select("solicitud_id"), allowMissingColumns=True)
        .groupBy("solicitud_id")
        .agg(F.max("request").alias("request"))
    )

    def select_timely(joined: DataFrame) -> DataFrame:
        intake_at = F.col("request.opened")
        entry_at = F.col("fecha")
        wait_seconds = seconds_between(intake_at, entry_at).alias("wait_seconds")
        timely_entries = joined.filter(
            entry_at.between(intake_at, intake_at + seconds_interval(hours * 3600))
        )
        return timely_entries.select(
            "avance_id", "solicitud_id", "request.area_id", "usuario_id", wait_seconds
        )

    output_table = warehouse.table(TIMELY_FOLLOW_UPS)
    pending_table = warehouse.table(PENDING_ENTRIES)
    if not pending_table.exists():
        empty_df = empty_dataframe(
            warehouse.spark,
            StructType([*valid_entries.schema, request_state.schema["request"]]),
        )
        output_table.replace(select_timely(empty_df))
        pending_table.replace(empty_df.drop("request"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "batch")
        label = batch_label(batch_id)
        new_entries = batch.filter(not_null("avance_id")).select(valid_entries.columns)
        pending_entries = pending_table.read().withColumn("new", F.lit(False))
        candidates = new_entries.withColumn("new", F.lit(True)).union(pending_entries)
        known_requests = batch.filter(not_null("request")).select(
            "solicitud_id", "request"
        )
        joined = salted_join(
            candidates, known_requests, "solicitud_id", "left", ["avance_id"]
        )
        output_table.append(select_timely(joined), label)
        unmatched_new = joined.filter(F.col("new") & F.col("request").isNull()).select(
            valid_entries.columns
        )
        matched_pending = joined.filter(~F.col("new") & not_null("request"))
        pending_table.replace_keys(unmatched_new, "avance_id", matched_pending, label)

    return with_state(
        valid_entries, request_state, warehouse, TIMELY_FOLLOW_UPS, process_batch
    )


def read_live(warehouse: Warehouse, name: str, keys: Sequence[str]) -> DataFrame:
    """Return a live table's current rows, e.g. `read_live(warehouse, *DAILY_ACTIVITY)`."""
    return LiveTable(warehouse.table(name), keys).read()


def stream_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and return daily progress entry counts for each staff area."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(
        count_daily_activity, users=source.read("usuarios"), warehouse=warehouse
    )
    backfill(source, ["avances"], job)
    return read_live(warehouse, *DAILY_ACTIVITY)


def stream_request_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and return each request's creator and current status from out-of-order entries."""
    warehouse = Warehouse.scratch(spark)
    job = partial(track_request_status, warehouse=warehouse)
    backfill(Source(spark, source_dir), ["avances"], job)
    return read_live(warehouse, *REQUEST_STATUS)


def stream_benefit_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and return benefit outcomes. The final results match the benefits mart."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    static_inputs = interventions.requests_with_labels(source), source.dimension
    backfill(
        source,
        ["avances"],
        lambda entries: track_benefit_results(entries, *static_inputs, warehouse),
    )
    return read_live(warehouse, *BENEFIT_RESULTS)


def stream_interventions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and return the live feed of one area's reminders and reports."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    static_inputs = interventions.requests_with_labels(source), source.dimension
    backfill(
        source,
        ["avances"],
        lambda entries: feed_follow_ups(entries, *static_inputs, warehouse),
    )
    return warehouse.read(FOLLOW_UP_FEED)


def stream_timely_follow_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the request and entry streams to find urgent requests' follow-ups within 48 hours."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    backfill(
        source,
        ["peticions", "avances"],
        partial(pair_timely_follow_ups, warehouse=warehouse),
    )
    return warehouse.read(TIMELY_FOLLOW_UPS)
