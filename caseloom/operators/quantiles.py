"""Exact quantiles per group, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.sequences import SkewAwareWindow
from caseloom.operators.skew import reusable


def ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_filter: Column | None = None,
) -> DataFrame:
    """Count the `occurrences` of each distinct value per group, including null, and rank them.

    Only values that satisfy `rank_filter` (default: non-null values) are ranked. Group the result
    by `keys` and aggregate it with `quantile`, alongside any metrics weighted by `occurrences`.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    rank_filter = F.col(value_col).isNotNull() if rank_filter is None else rank_filter
    weight = F.when(rank_filter, F.col("occurrences"))
    window = SkewAwareWindow.of(
        reusable(histogram_df, "histogram"), keys, [value_col]
    ).look_back(total={"_rank": weight}, overall={"_measured": weight})
    return window.rows().withColumn("_rank", F.col("_rank") + weight)


def quantile(value_col: str, percent: int) -> Column:
    """Return the ceil(n * percent / 100)-th smallest of a group's n ranked values; null if n is 0."""
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_measured") * percent, F.col(value_col))
    )


def occurrences_where(condition: Column) -> Column:
    """Count the rows in a group whose value satisfies `condition`."""
    return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))
