"""Tests that large key sets match exactly without a key broadcast or a full table shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.lookup import semi_join
from caseloom.sources.scratch import materialize
from tests.metrics import get_operator_metrics
from tests.support import frame, collect_sorted_tuples

ROWS, STEP = 40_000, 10


@pytest.fixture(autouse=True)
def threshold(configure) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": "60k"})


def build_sequence_df(spark, step: int, value: int) -> DataFrame:
    df = spark.range(0, ROWS, step, 2).select(F.col("id").cast("string"), F.lit(value))
    return materialize(df.toDF("_id", "n"), "test")


def assert_low_shuffle_volume(executed_df: DataFrame) -> None:
    assert (
        sum(get_operator_metrics(executed_df, "BroadcastExchange", "numOutputRows"))
        < ROWS / STEP / 4
    )
    assert (
        sum(get_operator_metrics(executed_df, "Exchange", "shuffleRecordsWritten"))
        < ROWS / 2
    )


def test_semi_join_filters_by_large_key_set(spark):
    matched_df = semi_join(
        build_sequence_df(spark, 1, 0), "_id", build_sequence_df(spark, STEP, 1)
    )
    assert collect_sorted_tuples(matched_df) == sorted(
        (str(n), 0) for n in range(0, ROWS, STEP)
    )
    assert_low_shuffle_volume(matched_df)


def test_keyed_table_merges_large_change_set_on_read(spark, warehouse):
    table = warehouse.keyed_table("t")
    table.replace(build_sequence_df(spark, 1, 0))
    table.replace_keys(build_sequence_df(spark, STEP, 1), "_id")
    table.replace_keys(
        build_sequence_df(spark, ROWS, 2), "_id", frame(spark, "_id string", [("10",)])
    )
    expected = {str(n): int(n % STEP == 0) for n in range(ROWS) if n != 10} | {"0": 2}
    current_df = table.read()
    assert collect_sorted_tuples(current_df) == sorted(expected.items())
    assert_low_shuffle_volume(current_df)

    keys_df = frame(
        spark, "key string", [("0",), ("0",), ("1",), ("10",), ("20",), (None,)]
    )
    assert collect_sorted_tuples(table.read_keys(keys_df, "key")) == [
        ("0", 2),
        ("1", 0),
        ("20", 1),
    ]


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("caseloom.operators.sieve._MAX_WORDS", 100)
    matched_df = semi_join(
        build_sequence_df(spark, 1, 0), "_id", build_sequence_df(spark, STEP, 1)
    )
    assert collect_sorted_tuples(matched_df) == sorted(
        (str(n), 0) for n in range(0, ROWS, STEP)
    )
    assert get_operator_metrics(matched_df, "BroadcastExchange", "numOutputRows") == [
        100
    ]
