"""Forecast weekly intake per area.

Most areas receive too few requests per week to estimate their own trend, so the forecast is
top-down: the recent level of total intake multiplied by the area's long-term share. Both are
exponentially weighted means, so fitting takes a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import week_of
from caseloom.functions.nulls import not_null
from caseloom.learning.models import report_metric
from caseloom.operators.skew import broadcast_if_small
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

NAME = "pronostico_semanal"
_LEVEL_HALF_LIFE_WEEKS = 8
_SHARE_HALF_LIFE_WEEKS = 52


def backtest_forecast(
    requests: DataFrame, areas: DataFrame, warehouse: Warehouse, horizon: int = 8
) -> DataFrame:
    """Backtest on the last `horizon` complete weeks and return forecasts alongside actuals.

    The week of the latest request is assumed to be incomplete. The naive baseline repeats the last
    week of the training period.
    """
    area_ids = broadcast_if_small(areas.select(F.col("_id").alias("area_id")))
    weekly = requests.filter(not_null("fechaIngreso")).groupBy(
        F.col("area").alias("area_id"), week_of("fechaIngreso").alias("week_start")
    )
    weekly = materialize(
        weekly.count().join(area_ids, "area_id", "left_semi"), "weekly"
    )
    latest_week = weekly.agg(F.max("week_start")).first()[0]
    holdout_start = F.date_sub(F.lit(latest_week).cast("date"), 7 * horizon)
    history = weekly.filter(F.col("week_start") < holdout_start)
    holdout_weeks = F.array(
        *[F.date_add(holdout_start, 7 * offset) for offset in range(horizon)]
    )
    actual = F.coalesce("count", F.lit(0)).alias("actual")
    results = (
        forecast_areas(history, F.date_sub(holdout_start, 7))
        .withColumn("week_start", F.explode(holdout_weeks))
        .join(weekly, ["area_id", "week_start"], "left")
        .select("area_id", "week_start", actual, "baseline", "forecast")
    )
    results = warehouse.table(NAME).replace(results)
    rmse_exprs = [
        F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2))
        for c in ("forecast", "baseline")
    ]
    report_metric(warehouse, NAME, results, "root mean squared error", *rmse_exprs)
    return results


def forecast_areas(history: DataFrame, last_week: Column) -> DataFrame:
    """Compute each area's weekly `forecast` as of `last_week`, using that week as the `baseline`.

    Weeks without requests have no row. They add nothing to the weighted sums but are included in
    the total weight, which covers every week since the first, so they count as zeros.
    """
    age_weeks = F.datediff(last_week, "week_start") / 7
    count = F.col("count")
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_WEEKS)
    area_sums = history.groupBy("area_id").agg(
        F.sum(count * F.pow(decay, age_weeks)).alias("recent"),
        F.sum(count * F.pow(0.5, age_weeks / _SHARE_HALF_LIFE_WEEKS)).alias("lasting"),
        F.sum(F.when(age_weeks == 0, count).otherwise(0)).alias("baseline"),
        (F.max(age_weeks) + 1).alias("weeks"),
    )
    area_sums = materialize(area_sums, "area-sums")
    level = F.sum("recent") * (1 - decay) / (1 - F.pow(decay, F.max("weeks")))
    scale_factor = area_sums.agg(F.try_divide(level, F.sum("lasting"))).scalar()
    forecast = F.coalesce(F.col("lasting") * scale_factor, F.lit(0.0))
    return area_sums.select("area_id", "baseline", forecast.alias("forecast"))


def forecast_weekly_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest an eight-week intake forecast per area on the most recent complete weeks."""
    source = Source(spark, source_dir)
    return backtest_forecast(
        source.read("peticions"), source.read("areas"), Warehouse.scratch(spark)
    )
