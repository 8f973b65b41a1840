"""Interventions mart: intake and follow-up events for one area's requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import timestamp_literal
from caseloom.marts.activity import activity_from_documents, filter_by_attribute_type
from caseloom.model import vocabulary as names
from caseloom.model.dimensions import Dimensions
from caseloom.model.entities import PROGRESS, REQUESTS
from caseloom.operators.lookup import look_up
from caseloom.operators.skew import salted_join
from caseloom.plans.requests import with_area, with_creator, with_type
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse

TABLE = "intervenciones_poblacion"
COLUMNS = (
    "id_solicitud",
    "id_usuario",
    "fecha",
    "tipo_intervencion",
    "detalle",
    "nombre_usuario",
    "tipo",
    "subtipo",
)


def filter_tracked_requests(requests: DataFrame, area: str, cutoff: date) -> DataFrame:
    """Filter enriched requests to those received by `area` on or after `cutoff`."""
    return requests.filter(
        (F.col("area") == area) & (F.col("fechaingreso") >= timestamp_literal(cutoff))
    )


def build_intake_events(tracked_requests: DataFrame) -> DataFrame:
    """Return one event per request, with its creator and intake timestamp."""
    return tracked_requests.select(
        F.col("_id").alias("id_solicitud"),
        F.col("usuario_id").alias("id_usuario"),
        F.col("fechaingreso").alias("fecha"),
        F.lit(names.INTAKE_EVENT).alias("tipo_intervencion"),
        "tipo",
        "subtipo",
    )


def build_follow_up_events(
    tracked_requests: DataFrame,
    activity: DataFrame,
    dimensions: Dimensions,
    carry_detail: bool,
) -> DataFrame:
    """Return one event per reminder or report attribute, with its entry's author and date.

    Reminders inherit the request's type and subtype. Reports have a fixed type; their subtype is
    the attribute's detail if `carry_detail` is set, and null otherwise.
    """
    is_follow_up = F.col("type_name").isin(names.REMINDER_EVENT, names.REPORT_EVENT)
    requests = tracked_requests.select(
        F.col("_id").alias("solicitud_id"), "tipo", "subtipo"
    )
    events = filter_by_attribute_type(activity, dimensions, is_follow_up).drop("fecha")
    events = salted_join(events, requests, "solicitud_id", spread_by=["avance_id"])
    is_report = F.col("type_name") == names.REPORT_EVENT
    detail = F.col("detalle") if carry_detail else F.lit(None).cast("string")
    derived_cols = {
        "detalle": detail,
        "tipo": F.when(is_report, names.REPORT_TYPE).otherwise(F.col("tipo")),
        "subtipo": F.when(is_report, detail).otherwise(F.col("subtipo")),
    }
    return events.withColumns(derived_cols).withColumnsRenamed(
        {
            "solicitud_id": "id_solicitud",
            "usuario_id": "id_usuario",
            "fecha_avance": "fecha",
            "type_name": "tipo_intervencion",
        }
    )


def with_user_name(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add `nombre_usuario`, the first name of each event's user."""
    return look_up(
        events, "id_usuario", dimensions("usuarios"), {"nombre_usuario": "nombre"}
    )


def build_interventions(
    requests: DataFrame,
    activity: DataFrame,
    dimensions: Dimensions,
    area: str = names.INTERVENTION_AREA,
    cutoff: date = names.INTERVENTION_CUTOFF,
    carry_detail: bool = False,
) -> DataFrame:
    """Build the mart from requests enriched with creator, area and type. Duplicates are kept."""
    tracked_requests = filter_tracked_requests(requests, area, cutoff)
    follow_ups = build_follow_up_events(
        tracked_requests, activity, dimensions, carry_detail
    )
    events = build_intake_events(tracked_requests).unionByName(
        follow_ups, allowMissingColumns=True
    )
    return with_user_name(events, dimensions).select(*COLUMNS)


def requests_with_labels(source: Source) -> DataFrame:
    """Read requests from the source and add their area and type labels."""
    return with_type(
        with_area(source.rows(REQUESTS), source.dimension), source.dimension
    )


def build_interventions_from_source(source: Source, **options) -> DataFrame:
    """Build the mart directly from source documents, passing `options` to `build_interventions`."""
    requests = with_creator(requests_with_labels(source), source.rows(PROGRESS))
    activity = activity_from_documents(source.read("avances"))
    return build_interventions(requests, activity, source.dimension, **options)


def interventions_mart(
    spark: SparkSession,
    source_dir: str,
    area: str = names.INTERVENTION_AREA,
    cutoff: date = names.INTERVENTION_CUTOFF,
    carry_detail: bool = False,
) -> DataFrame:
    """Rebuild the table of intake and follow-up events for one area's requests."""
    source = Source(spark, source_dir)
    mart = build_interventions_from_source(
        source, area=area, cutoff=cutoff, carry_detail=carry_detail
    )
    return Warehouse.scratch(spark).table(TABLE).replace(mart)
