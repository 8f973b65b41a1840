"""Reports on response times, open backlog and stalled requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import day_of, timestamp_literal, seconds_between
from caseloom.functions.nulls import not_null
from caseloom.model.vocabulary import CLOSED_STATES
from caseloom.operators.lookup import look_up
from caseloom.operators.quantiles import occurrences_where, quantile, ranked_histogram
from caseloom.operators.skew import salted_join
from caseloom.sources.collections import Source

PERCENTILES = (50, 90, 99)
_TWO_DAYS_SECONDS = 48 * 3600
# The sketch's rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def entry_ages(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry's `peticion`, `estado` and `age` (whole seconds since request intake).

    Entries with a null date or a date before intake are excluded.
    """
    intakes = requests.select(F.col("_id").alias("peticion"), "fechaIngreso")
    entry_dates = entries.select("_id", "peticion", "estado", "fecha")
    age = seconds_between(F.col("fechaIngreso"), F.col("fecha")).alias("age")
    joined = salted_join(entry_dates, intakes, "peticion", spread_by=["_id"])
    return joined.filter(F.col("fecha") >= F.col("fechaIngreso")).select(
        "peticion", "estado", age
    )


def response_times(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the exact median and p90 time to first entry, per area and urgency."""
    ages_by_request = entry_ages(requests, entries).groupBy(
        F.col("peticion").alias("_id")
    )
    wait_times = (
        requests.filter(not_null("fechaIngreso"))
        .select("_id", F.col("area").alias("area_id"), "urgencia")
        .join(ages_by_request.agg(F.min("age").alias("wait")), "_id", "left")
    )
    group_cols = ["area_id", "urgencia"]
    wait_seconds = F.col("wait")
    return (
        ranked_histogram(wait_times, group_cols, "wait")
        .groupBy(group_cols)
        .agg(
            F.sum("occurrences").alias("requests"),
            occurrences_where(wait_seconds.isNotNull()).alias("answered"),
            occurrences_where(wait_seconds <= _TWO_DAYS_SECONDS).alias("within_48h"),
            quantile("wait", 50).alias("median_seconds"),
            quantile("wait", 90).alias("p90_seconds"),
        )
    )


def estimate_ages(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Estimate `PERCENTILES` of request age per entry state, using sketches merged across tasks."""
    fractions = [percent / 100 for percent in PERCENTILES]
    age_stats = entry_ages(requests, entries).groupBy(
        F.col("estado").alias("estado_id")
    )
    age_stats = age_stats.agg(
        F.count("*").alias("entries"),
        F.percentile_approx("age", fractions, _SKETCH_ACCURACY).alias("age_seconds"),
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(PERCENTILES)).alias("pct"), "age_seconds"
    )
    exploded = age_stats.select("estado_id", "entries", F.inline(percentile_pairs))
    return exploded.select("estado_id", "pct", "entries", "age_seconds")


def open_backlog(
    requests: DataFrame, entries: DataFrame, states: DataFrame
) -> DataFrame:
    """Count received and open requests per area and day.

    To avoid exploding each request into one row per day, the backlog is a running sum of deltas:
    +1 at intake, -1 when the end-of-day state changes to closed and +1 when it changes back to open.
    Both windows run over daily aggregates, so each window partition has at most one row per day.
    """
    closed_states = states.filter(F.col("nombre").isin(*CLOSED_STATES))
    flagged = look_up(
        entries.filter(not_null("fecha")), "estado", closed_states, {"closed": F.lit(1)}
    )
    end_of_day_states = flagged.groupBy("peticion", day_of("fecha").alias("day")).agg(
        F.max_by(F.coalesce("closed", F.lit(0)), F.struct("fecha", "_id")).alias(
            "closed"
        )
    )
    prev_closed = F.lag("closed", 1, 0).over(
        Window.partitionBy("peticion").orderBy("day")
    )
    deltas = end_of_day_states.withColumn("change", prev_closed - F.col("closed"))

    intakes = requests.filter(not_null("fechaIngreso")).select(
        F.col("_id").alias("peticion"),
        F.col("area").alias("area_id"),
        day_of("fechaIngreso").alias("intake"),
    )
    deltas = deltas.filter(F.col("change") != 0).join(intakes, "peticion")
    events = intakes.select("area_id", "intake", F.lit(1), F.lit(1)).union(
        deltas.select("area_id", F.greatest("day", "intake"), F.lit(0), "change")
    )
    daily_totals = (
        events.toDF("area_id", "day", "received", "change")
        .groupBy("area_id", "day")
        .agg(F.sum("received").alias("received"), F.sum("change").alias("change"))
        .withColumn("last_day", intakes.select(F.max("intake")).scalar())
    )
    area_window = Window.partitionBy("area_id").orderBy("day")
    intervals = daily_totals.withColumns(
        {
            "open_requests": F.sum("change").over(area_window),
            "until": F.least(
                F.date_sub(F.lead("day").over(area_window), 1), "last_day"
            ),
        }
    )
    intervals = intervals.filter(F.col("day") <= F.col("until"))
    received = F.when(
        F.col("calendar_day") == F.col("day"), F.col("received")
    ).otherwise(0)
    return intervals.withColumn(
        "calendar_day", F.explode(F.sequence("day", "until"))
    ).select("area_id", "calendar_day", received.alias("received"), "open_requests")


def find_stalled(
    requests: DataFrame,
    entries: DataFrame,
    states: DataFrame,
    as_of: datetime,
    idle_days: int = 90,
) -> DataFrame:
    """Find requests open and idle for at least `idle_days` at `as_of`, using only earlier records."""
    cutoff = timestamp_literal(as_of)
    entry_summary = (
        entries.filter(F.col("fecha") < cutoff)
        .groupBy(F.col("peticion").alias("_id"))
        .agg(
            F.max(F.struct("fecha", "_id", "estado")).alias("last"),
            F.count("*").alias("entries"),
        )
    )
    requests_as_of = requests.filter(F.col("fechaIngreso") < cutoff).join(
        entry_summary, "_id", "left"
    )
    last_activity = F.greatest("fechaIngreso", "last.fecha")
    snapshot = look_up(
        requests_as_of, "last.estado", states, {"estado": "nombre"}
    ).select(
        "_id",
        F.col("area").alias("area_id"),
        "estado",
        last_activity.alias("last_activity"),
        F.datediff(cutoff.cast("date"), last_activity.cast("date")).alias("idle_days"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
    )
    is_open = F.col("estado").isNull() | ~F.col("estado").isin(*CLOSED_STATES)
    return snapshot.filter(is_open & (F.col("idle_days") >= idle_days))


def first_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the time from intake to the first progress entry, per area and urgency."""
    source = Source(spark, source_dir)
    return response_times(source.read("peticions"), source.read("avances"))


def approx_waiting_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate median and tail percentiles of request age at entry time, per state."""
    source = Source(spark, source_dir)
    return estimate_ages(source.read("peticions"), source.read("avances"))


def daily_open_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of open requests per area at the end of each day."""
    read = Source(spark, source_dir).read
    return open_backlog(read("peticions"), read("avances"), read("avanceestados"))


def stalled_requests_as_of(
    spark: SparkSession, source_dir: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Report open requests with no activity for at least 90 days as of a UTC timestamp."""
    read = Source(spark, source_dir).read
    return find_stalled(
        read("peticions"), read("avances"), read("avanceestados"), as_of
    )
