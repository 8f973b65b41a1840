"""Tests that a refresh avoids unnecessary shuffles and writes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caseloom.audits.loads import count_mart_rows
from caseloom.marts.demographics import person_timeline
from caseloom.operators.merge import upsert
from caseloom.operators.skew import SMALL_INPUT_SETTING
from caseloom.plans.load import merge_into
from caseloom.plans.refresh import refresh_warehouse
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Table
from tests.metrics import get_operator_metrics
from tests.scenarios import build_three_request_scenario
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    frame,
    collect_rows,
    collect_sorted_tuples,
)


def test_initial_load_shuffles_only_duplicate_ids(
    spark, configure, warehouse, monkeypatch
):
    configure({SMALL_INPUT_SETTING: "0"})
    written_dfs = []
    monkeypatch.setattr(
        Table, "replace", lambda table, df, label: written_dfs.append(df)
    )
    id_col = F.col("id")
    incoming_df = spark.range(1010).select(
        (id_col % 1000).cast("string"), id_col, -id_col, id_col
    )
    incoming_df = materialize(incoming_df.toDF("_id", "owner", "value", "seq"), "test")
    merge_into(
        warehouse.keyed_table("t"), incoming_df, ["seq"], "", insert_only=["owner"]
    )
    [merged_df] = written_dfs
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        upsert(None, incoming_df, "_id", ["seq"], insert_only=["owner"])
    )
    assert (
        sum(get_operator_metrics(merged_df, "Exchange", "shuffleRecordsWritten")) <= 20
    )


def test_timeline_skips_materialization_without_hot_keys(
    spark, make_source, written_plans
):
    folder = make_source(**build_three_request_scenario()).folder
    timeline = collect_rows(person_timeline(spark, folder))
    assert_same_rows(timeline, compute_expected_rows(folder, "person_timeline"))
    assert not written_plans


def test_count_mart_rows_aggregates_only_people_linked_to_deletions(
    spark, make_source, warehouse
):
    refresh_warehouse(make_source(**build_three_request_scenario()), warehouse, "first")
    deletions_df = frame(spark, "coleccion string, _id string", [("avances", "v1")])
    expected = collect_sorted_tuples(count_mart_rows(deletions_df, warehouse))
    id_col = F.col("id").cast("string")
    unrelated_df = spark.range(2000).select(
        id_col.alias("_id"), id_col.alias("solicitud_id")
    )
    people_table = warehouse.table("afectada")
    people_table.update(
        lambda df: df.unionByName(unrelated_df, allowMissingColumns=True)
    )
    counts_df = count_mart_rows(deletions_df, warehouse)
    assert collect_sorted_tuples(counts_df) == expected != []
    assert sum(get_operator_metrics(counts_df, "Aggregate", "numOutputRows")) < 100


def test_tables_use_zstd_compression(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3, numPartitions=1))
    [file] = Path(table.path).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
