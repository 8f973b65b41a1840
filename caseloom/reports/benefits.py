"""Benefit outcome and turnaround time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import day_of
from caseloom.marts.benefits import build_benefits_from_source
from caseloom.operators.lookup import look_up
from caseloom.operators.quantiles import occurrences_where, quantile, ranked_histogram
from caseloom.operators.sequences import with_group_totals
from caseloom.operators.skew import reusable
from caseloom.sources.collections import Source

# Maps each stage name to its start and end date columns.
STAGES = {
    "intake_to_acta": ("intake", "fecha_acta"),
    "acta_to_spb": ("fecha_acta", "fecha_spb"),
    "intake_to_spb": ("intake", "fecha_spb"),
}


def with_intake(benefits: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an `intake` column with the intake date of each benefit's request."""
    return look_up(
        benefits, "solicitud_id", requests, {"intake": day_of("fechaIngreso")}
    )


def outcome_rates(benefits: DataFrame) -> DataFrame:
    """Compute each outcome's share of all and of answered benefits, per intake year and type."""
    group_cols = ["intake_year", "pedido"]
    counts = benefits.withColumn("intake_year", F.year("intake")).groupBy(
        *group_cols, "resultado"
    )
    counts = counts.agg(F.count("*").alias("benefits"))
    count = F.col("benefits")
    answered_count = F.when(F.col("resultado").isNotNull(), count)
    return with_group_totals(
        counts, group_cols, ["resultado"], asked=count, answered=answered_count
    ).select(
        *counts.columns,
        (count / F.col("asked")).alias("share"),
        F.try_divide(answered_count, F.col("answered")).alias("share_of_answered"),
    )


def turnaround(benefits: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 duration in days per benefit type and stage."""
    durations = [
        F.datediff(end, start).alias(name) for name, (start, end) in STAGES.items()
    ]
    stages = benefits.select("pedido", *durations).unpivot(
        "pedido", list(STAGES), "stage", "days"
    )
    days = F.col("days")
    is_valid = days >= 0
    total_days = F.sum(F.when(is_valid, days * F.col("occurrences")))
    return (
        ranked_histogram(stages, ["pedido", "stage"], "days", is_valid)
        .groupBy("pedido", "stage")
        .agg(
            occurrences_where(days.isNull()).alias("undated"),
            occurrences_where(days < 0).alias("reversed"),
            occurrences_where(is_valid).alias("measured"),
            F.try_divide(total_days, occurrences_where(is_valid)).alias("mean_days"),
            quantile("days", 50).alias("median_days"),
            quantile("days", 90).alias("p90_days"),
        )
    )


def _load_benefits_with_intake(source: Source) -> DataFrame:
    return with_intake(
        reusable(build_benefits_from_source(source), "benefits"),
        source.read("peticions"),
    )


def benefit_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the distribution of outcomes per benefit type and intake year."""
    return outcome_rates(_load_benefits_with_intake(Source(spark, source_dir)))


def benefit_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report turnaround in days between intake, formal record and dispatch, per benefit type."""
    return turnaround(_load_benefits_with_intake(Source(spark, source_dir)))
