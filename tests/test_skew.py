"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caseloom.operators.quantiles import quantile, ranked_histogram
from caseloom.operators.sequences import SkewAwareWindow, number_rows, sessionize
from caseloom.operators.skew import fits_broadcast, salted_join
from caseloom.sources.scratch import materialize
from tests.support import frame, in_order, collect_sorted_tuples

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where keys 0 and null each hold about a third of the rows; most values are null."""
    rng = random.Random(3)
    keys = [rng.choice([0, None, rng.randrange(1, 300)]) for _ in range(ROW_COUNT)]
    values = [rng.randrange(9) if rng.random() < 0.002 or key else None for key in keys]
    return frame(
        spark, "key int, n int, value int", list(zip(keys, range(ROW_COUNT), values))
    )


@pytest.fixture
def largest_share(configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def get_largest_partition_share(df) -> float:
        partition_sizes = (
            df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.hash("*")))
            .collect()
        )
        return max(row[1] for row in partition_sizes) / sum(
            row[1] for row in partition_sizes
        )

    return get_largest_partition_share


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_rows = [
        (0, "a"),
        (0, "b"),
        (None, "c"),
        *[(key, "d") for key in range(1, 150)],
    ]
    small_df = frame(spark, "key int, label string", lookup_rows)
    assert collect_sorted_tuples(
        salted_join(skewed, small_df, "key", how)
    ) == collect_sorted_tuples(skewed.join(small_df, "key", how))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full")


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_splits_hot_keys_across_partitions(
    spark, configure, skewed, largest_share
):
    configure({"spark.sql.shuffle.partitions": "32"})
    small_df = spark.range(300).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("label")
    )
    assert largest_share(skewed.join(small_df, "key", "left")) > 0.3
    assert largest_share(salted_join(skewed, small_df, "key", "left")) < 0.12


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_salted_join_handles_skew_caused_by_fan_out(
    spark, configure, largest_share, limit
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": limit,
        }
    )
    large_df = frame(spark, "key int, n int", [(n % 100, n) for n in range(ROW_COUNT)])
    small_df = frame(
        spark, "key int, meets int", [(key, 60) for key in [*range(100), *[0] * 100]]
    )
    joined_df = salted_join(large_df, small_df, "key", partners="meets")
    assert joined_df.count() == 2 * ROW_COUNT
    assert largest_share(joined_df) < 0.15


def test_broadcast_requires_known_size_within_threshold(spark, configure, skewed):
    materialized_df = materialize(skewed, "test")
    assert fits_broadcast(materialized_df)
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert not fits_broadcast(materialized_df)


@pytest.mark.usefixtures("any_size")
def test_look_back_matches_standard_window_functions(skewed):
    value = F.col("value")
    result = (
        SkewAwareWindow.of(skewed, ["key"], ["n"])
        .look_back(
            last={"last": value}, total={"total": value}, overall={"overall": value}
        )
        .look_back(total={"chained": F.col("last")})
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("n").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = (
        skewed.withColumn(
            "last", F.last(value, ignorenulls=True).over(preceding_window)
        )
        .withColumn("total", F.sum(value).over(preceding_window))
        .withColumn("overall", F.sum(value).over(key_window))
        .withColumn("chained", F.sum("last").over(preceding_window))
        .fillna(0, ["total", "overall", "chained"])
    )
    assert collect_sorted_tuples(result.rows()) == collect_sorted_tuples(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_skew_aware_window_splits_hot_keys_across_partitions(skewed, largest_share):
    running_counts = SkewAwareWindow.of(skewed, ["key"], ["n"]).look_back(
        total={"before": F.lit(1)}
    )
    assert largest_share(running_counts.rows()) < 0.15


@pytest.mark.usefixtures("any_size")
def test_sessions_continue_across_slice_boundaries(spark):
    times = [0] * 500 + list(range(0, 1000, 5)) + [1001, 1006, 2000]
    events_df = frame(
        spark, "key int, t int, n int", [(1, time, n) for n, time in enumerate(times)]
    )
    actual = collect_sorted_tuples(
        sessionize(events_df, ["key"], "t", "n", F.lit(5)), "n", "run.n", "place_in_run"
    )
    assert actual == [(n, 0, n) for n in range(700)] + [
        (700, 700, 0),
        (701, 700, 1),
        (702, 702, 0),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(configure, skewed):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbered_rows = collect_sorted_tuples(
        number_rows(skewed, ["key", "n"], "place"), "key", "n", "place"
    )
    assert [row_number for _, _, row_number in numbered_rows] == list(
        range(1, ROW_COUNT + 1)
    )


@pytest.mark.usefixtures("any_size")
def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    keys = [rng.choice([None, None, rng.randrange(60)]) for _ in range(900)]
    rows = [(key, rng.randrange(900)) for key in keys]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    expected = [
        (key, *[sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in (50, 90)])
        for key, values in values_by_key.items()
    ]
    with_nulls_df = frame(
        spark, "key int, value int", [*rows, (None, None), (99, None)]
    )
    histogram_df = ranked_histogram(with_nulls_df, ["key"], "value")
    result_df = histogram_df.groupBy("key").agg(
        quantile("value", 50), quantile("value", 90)
    )
    assert collect_sorted_tuples(result_df) == in_order([*expected, (99, None, None)])
