"""Reports on request state transitions and handoffs between areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import seconds_between
from caseloom.functions.nulls import not_null
from caseloom.operators.lookup import look_up
from caseloom.operators.sequences import SkewAwareWindow, with_previous
from caseloom.sources.collections import Source

_ENTRY_ORDER = ["fecha", "_id"]


def count_transitions(entries: DataFrame, states: DataFrame) -> DataFrame:
    """Compute state transition counts, probabilities and mean durations from consecutive entries."""
    dated_entries = entries.filter(not_null("peticion", "fecha"))
    entry_states = look_up(dated_entries, "estado", states, {"state": "nombre"})
    entry_states = entry_states.select("peticion", "state", *_ENTRY_ORDER)
    transitions = (
        with_previous(entry_states, ["peticion"], _ENTRY_ORDER, ["state", "fecha"])
        .filter(not_null("previous"))
        .groupBy(
            F.col("previous.state").alias("from_state"),
            F.col("state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("peticion").alias("requests"),
            F.avg(seconds_between(F.col("previous.fecha"), F.col("fecha"))).alias(
                "mean_seconds"
            ),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    probability = (F.col("transitions") / outgoing_total).alias("probability")
    return transitions.select(*transitions.columns[:-1], probability, "mean_seconds")


def count_handoffs(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Count handoffs and bounce-backs between the areas of consecutive entries' authors."""
    dated_entries = entries.filter(not_null("peticion", "fecha"))
    entry_areas = look_up(dated_entries, "usuario", users, {"area": "area"}).filter(
        not_null("area")
    )
    area = F.col("area")
    prev_area = F.col("area_before")
    handoffs = (
        SkewAwareWindow.of(
            entry_areas.select("peticion", "area", *_ENTRY_ORDER),
            ["peticion"],
            _ENTRY_ORDER,
        )
        .look_back(last={"area_before": area})
        .look_back(last={"last_sender": F.when(prev_area != area, prev_area)})
        .rows()
        .filter(prev_area != area)
    )
    # A return to the last sender counts both as a handoff and as a bounce on the reverse route.
    handoff = F.struct(prev_area.alias("from_area_id"), area.alias("to_area_id"))
    bounce = F.struct(area.alias("from_area_id"), prev_area.alias("to_area_id"))
    routes = F.array_compact(
        F.array(handoff, F.when(area == F.col("last_sender"), bounce))
    )
    return (
        handoffs.select("peticion", F.posexplode(routes).alias("is_bounce", "route"))
        .groupBy("route.from_area_id", "route.to_area_id")
        .agg(
            F.count_if(F.col("is_bounce") == 0).alias("handoffs"),
            F.count_distinct("peticion").alias("requests"),
            F.count_if(F.col("is_bounce") == 1).alias("bounced"),
        )
    )


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the frequency and mean duration of each request state transition."""
    source = Source(spark, source_dir)
    return count_transitions(source.read("avances"), source.read("avanceestados"))


def area_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report handoffs between areas and how often a request returns directly to the sender."""
    source = Source(spark, source_dir)
    return count_handoffs(source.read("avances"), source.read("usuarios"))
