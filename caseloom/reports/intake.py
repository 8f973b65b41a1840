"""Request intake volume reports by area and channel, facility and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import month_of, week_of
from caseloom.functions.nulls import not_null
from caseloom.functions.text import MISSING_MARKERS
from caseloom.operators.lookup import look_up
from caseloom.operators.skew import reusable
from caseloom.plans.requests import complexes_by_name
from caseloom.sources.collections import Source

_BASELINE_WEEKS = 8


def count_by_month(
    requests: DataFrame, areas: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count monthly requests per area and channel, with year-to-date and year-over-year metrics.

    Missing months are filled with zero. The windows run over monthly aggregates, so each window
    partition has at most one row per calendar month.
    """
    dated_requests = requests.filter(not_null("fechaIngreso"))
    enriched = look_up(dated_requests, "area", areas, {"area": "nombre"})
    enriched = look_up(enriched, "canal", channels, {"canal": "nombre"})
    counts = enriched.groupBy(
        "area", "canal", month_of("fechaIngreso").alias("month")
    ).count()

    series_window = Window.partitionBy("area", "canal")
    fill_end = F.coalesce(
        F.add_months(F.lead("month").over(series_window.orderBy("month")), -1), "month"
    )
    months = F.sequence("month", "until", F.make_ym_interval(months=F.lit(1)))
    gap_filled = counts.withColumn("until", fill_end).withColumn(
        "month_start", F.explode(months)
    )
    intake_count = F.when(
        F.col("month_start") == F.col("month"), F.col("count")
    ).otherwise(0)

    current_count = F.col("requests")
    prior_year_count = F.lag(current_count, 12).over(
        series_window.orderBy("month_start")
    )
    ytd_window = Window.partitionBy("area", "canal", F.year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.select(
        "area", "canal", "month_start", intake_count.alias("requests")
    ).withColumns(
        {
            "year_to_date": F.sum(current_count).over(ytd_window),
            "yearly_change": F.try_divide(
                current_count - prior_year_count, prior_year_count
            ),
        }
    )


def rank_subtypes(
    requests: DataFrame, units: DataFrame, request_types: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most frequent subtypes and their shares per facility complex and year."""
    complexes = complexes_by_name(units)
    enriched = look_up(
        requests, "lugar.nombre", complexes, {"complejo": "complejo"}, "nombre"
    )
    enriched = look_up(enriched, "tipo", request_types, {"subtipo": "nombre"})
    dimensions = enriched.select(
        "complejo", F.year("fechaIngreso").alias("intake_year"), "subtipo"
    )
    dimensions = dimensions.filter(not_null(*dimensions.columns))
    counts = dimensions.groupBy(dimensions.columns).agg(F.count("*").alias("requests"))
    window = Window.partitionBy("complejo", "intake_year")
    return counts.select(
        "complejo",
        "intake_year",
        F.row_number()
        .over(window.orderBy(F.desc("requests"), "subtipo"))
        .alias("ranking"),
        "subtipo",
        "requests",
        (F.col("requests") / F.sum("requests").over(window)).alias("share"),
    ).filter(F.col("ranking") <= top_n)


def find_spikes(
    requests: DataFrame, min_requests: int = 2, factor: float = 3
) -> DataFrame:
    """Find weeks in which a place's intake exceeds `factor` times its prior eight-week average.

    The first eight weeks of data have an incomplete baseline and are never flagged.
    """
    weeks = requests.filter(not_null("fechaIngreso")).select(
        F.col("lugar.nombre").alias("lugar"),
        week_of("fechaIngreso").alias("week_start"),
    )
    weeks = weeks.filter(~F.col("lugar").isin("", *MISSING_MARKERS))
    counts = reusable(
        weeks.groupBy(weeks.columns).agg(F.count("*").alias("requests")), "weeks"
    )
    lookback_days = 7 * _BASELINE_WEEKS
    baseline_window = (
        Window.partitionBy("lugar")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = (
        F.coalesce(F.sum("requests").over(baseline_window), F.lit(0)) / _BASELINE_WEEKS
    )
    first_eligible_week = counts.select(
        F.date_add(F.min("week_start"), lookback_days)
    ).scalar()
    return counts.withColumn("baseline", baseline).filter(
        (F.col("requests") >= min_requests)
        & (F.col("requests") > factor * F.col("baseline"))
        & (F.col("week_start") >= first_eligible_week)
    )


def monthly_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly intake per area and channel, with year-to-date and year-over-year metrics."""
    source = Source(spark, source_dir)
    return count_by_month(
        source.read("peticions"), source.read("areas"), source.read("canals")
    )


def top_subtypes_by_complex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the five most frequent request subtypes per facility complex and year."""
    read = Source(spark, source_dir).read
    return rank_subtypes(read("peticions"), read("unidades"), read("tipopeticions"))


def place_intake_spikes(
    spark: SparkSession, source_dir: str, min_requests: int = 2, factor: float = 3
) -> DataFrame:
    """Report weekly intake spikes per place, which may indicate a problem at that location."""
    return find_spikes(
        Source(spark, source_dir).read("peticions"), min_requests, factor
    )
