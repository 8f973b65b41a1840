"""Workload reports for staff and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import month_of, seconds_interval
from caseloom.functions.nulls import not_null
from caseloom.marts.interventions import build_interventions_from_source
from caseloom.model import vocabulary as names
from caseloom.operators.hierarchy import walk_hierarchy
from caseloom.operators.sequences import sessionize
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize


def rank_users(interventions: DataFrame) -> DataFrame:
    """Count events per user and month, with each user's share and rank within the month."""
    event_type = F.col("tipo_intervencion")
    monthly_counts = (
        interventions.filter(not_null("fecha"))
        .groupBy(month_of("fecha").alias("month_start"), "id_usuario", "nombre_usuario")
        .agg(
            F.count_if(event_type == names.INTAKE_EVENT).alias("cargas"),
            F.count_if(event_type == names.REPORT_EVENT).alias("informes"),
            F.count_if(event_type == names.REMINDER_EVENT).alias("reiteratorios"),
            F.count_distinct("id_solicitud").alias("requests"),
            F.count("*").alias("events"),
        )
    )
    month_window = Window.partitionBy("month_start")
    ranking_cols = {
        "share": F.col("events") / F.sum("events").over(month_window),
        "month_rank": F.rank().over(month_window.orderBy(F.desc("events"))),
    }
    return monthly_counts.withColumns(ranking_cols).drop("events")


def find_sessions(entries: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each user's entries, splitting on gaps longer than `max_gap_minutes`."""
    dated_entries = entries.filter(not_null("usuario", "fecha"))
    dated_entries = dated_entries.select("_id", "usuario", "fecha", "peticion")
    return (
        sessionize(
            dated_entries,
            ["usuario"],
            "fecha",
            "_id",
            seconds_interval(60 * max_gap_minutes),
        )
        .groupBy("usuario", F.col("run.fecha").alias("session_start"))
        .agg(
            F.max("fecha").alias("session_end"),
            F.count("*").alias("entries"),
            F.count_distinct("peticion").alias("requests"),
        )
    )


def roll_up_areas(
    areas: DataFrame, requests: DataFrame, entries: DataFrame
) -> DataFrame:
    """Roll up area, request and entry counts over each area's subtree.

    Facts are pre-aggregated to one row per area, so the hierarchy traversal only processes those rows.
    """
    entry_counts = entries.groupBy(F.col("peticion").alias("_id")).count()
    per_area = (
        requests.join(entry_counts, "_id", "left")
        .groupBy(F.col("area").alias("_id"))
        .agg(
            F.count("*").alias("own_requests"), F.sum("count").alias("subtree_entries")
        )
    )
    area_counts = areas.join(per_area, "_id", "left").fillna(
        0, ["own_requests", "subtree_entries"]
    )
    area_counts = materialize(area_counts, "area-counts").withColumns(
        {
            "subtree_areas": F.lit(1).cast("long"),
            "subtree_requests": F.col("own_requests"),
        }
    )
    totals = walk_hierarchy(
        area_counts, "parent", ["subtree_areas", "subtree_requests", "subtree_entries"]
    )
    return totals.join(
        area_counts.select("_id", "nombre", "own_requests"), "_id"
    ).select(
        "_id",
        "nombre",
        "subtree_areas",
        "own_requests",
        "subtree_requests",
        "subtree_entries",
    )


def interventions_by_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each staff member's monthly workload and rank from the interventions mart."""
    return rank_users(build_interventions_from_source(Source(spark, source_dir)))


def user_work_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each staff member's work sessions, with entry and request counts."""
    return find_sessions(Source(spark, source_dir).read("avances"))


def area_subtree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report request and progress entry counts for each area, including its descendants."""
    read = Source(spark, source_dir).read
    return roll_up_areas(read("areas"), read("peticions"), read("avances"))
