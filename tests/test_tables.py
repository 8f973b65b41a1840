"""Tests for warehouse tables and the shared scratch folder."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caseloom.model.entities import PROGRESS, REQUESTS
from caseloom.operators.merge import upsert
from caseloom.plans.requests import label_requests
from caseloom.sources.buckets import BUCKET_BYTES_SETTING
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize, scratch_folder
from caseloom.sources.tables import Warehouse
from tests.support import (
    SimulatedCrash,
    get_data_folder,
    frame,
    get_executed_plan,
    collect_sorted_tuples,
)


def test_table_can_be_overwritten_with_transform_of_itself(spark, warehouse):
    table = warehouse.table("t")
    initial_df = table.replace(spark.range(3))
    table.update(lambda df: df.select(F.col("id") * 10), "tens")
    assert collect_sorted_tuples(table.read()) == [(0,), (10,), (20,)]
    assert (
        collect_sorted_tuples(initial_df)
        == collect_sorted_tuples(table.read(before="tens"))
        == [(0,), (1,), (2,)]
    )
    assert table.superseded() == table.folders(before="tens")


def test_replacing_with_no_rows_leaves_an_empty_table(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3))
    assert table.replace(spark.range(0)).dtypes == [("id", "bigint")]
    assert table.read().count() == 0


def test_failed_or_uncommitted_write_is_not_visible(spark, warehouse, stop_at):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="boom"):
        table.replace(spark.range(5).select(F.raise_error("boom").cast("long")))
    stop_at("second")
    with pytest.raises(SimulatedCrash):
        table.replace(spark.range(7), "second")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    assert table.replace(spark.range(7), "second").count() == 7


def test_append_keeps_duplicates_but_is_idempotent_per_label(spark, warehouse):
    table = warehouse.table("t")
    for label in ("a", "a", "b", "", ""):
        table.append(spark.range(2), label)
    assert (table.read().count(), table.read_written("b").count()) == (8, 2)
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upsert_does_not_shuffle_large_bucketed_table(spark, configure, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "it's 100% here"))
    configure({BUCKET_BYTES_SETTING: "1500", "spark.sql.adaptive.enabled": "false"})
    initial_df = spark.range(2000, numPartitions=2).select(
        F.col("id").cast("string").alias("_id"), "id"
    )
    table = warehouse.table("solicitudes")
    file_count = len(table.replace(materialize(initial_df, "test")).inputFiles())
    updates_df = frame(
        spark, "_id string, id long, seq int", [("7", -7, 1), ("new", -1, 2)]
    )

    plan = get_executed_plan(upsert(table.read(), updates_df, "_id", ["seq"]))
    plan_above_scan, bucketed_marker, _ = plan.partition("Bucketed: true")
    assert bucketed_marker and "Exchange" not in plan_above_scan

    merged_df = table.update(
        lambda target_df: upsert(target_df, updates_df, "_id", ["seq"])
    )
    assert collect_sorted_tuples(merged_df.filter("id < 0")) == [("7", -7), ("new", -1)]
    assert merged_df.count() == 2001
    assert file_count <= len(merged_df.inputFiles()) <= 2 * file_count
    assert not spark.catalog.listTables()


def test_label_requests_writes_one_file_per_bucket_with_broadcast_disabled(
    spark, configure, warehouse
):
    configure(
        {BUCKET_BYTES_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = Source(spark, get_data_folder("sf0.01"))
    table = warehouse.table(REQUESTS.table)
    table.replace(source.rows(REQUESTS))
    lookups = source.rows(PROGRESS), source.dimension, source.read("unidades")
    for _ in range(2):
        output_files = table.update(
            lambda df: label_requests(df, *lookups)
        ).inputFiles()
        assert (
            8
            <= len(output_files)
            == len({re.search(r"_(\d+)\.c000", file)[1] for file in output_files})
        )


@pytest.mark.usefixtures("any_size")
def test_keyed_writes_replace_and_delete_groups_and_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("caseloom.sources.tables.MAX_KEYED_WRITES", 3)
    rng, table, expected = (
        random.Random(5),
        warehouse.table("t"),
        [(1, 0), (1, 0), (2, 0)],
    )
    table.replace(frame(spark, "key int, n int", expected))
    for step in range(1, 6):
        rows = [(rng.randrange(5), step) for _ in range(3)]
        deleted_keys = [(key,) for key in rng.sample(range(5), 2)]
        deleted_keys_df = frame(spark, "key int", deleted_keys)
        table.replace_keys(frame(spark, "key int, n int", rows), "key", deleted_keys_df)
        affected_keys = {row[0] for row in [*rows, *deleted_keys]}
        expected = sorted(
            [row for row in expected if row[0] not in affected_keys] + rows
        )
        assert (
            collect_sorted_tuples(table.read()) == expected
            and len(table.folders()) <= 3
        )


def test_revise_writes_only_changed_rows_and_tracks_old_and_new_values(
    spark, warehouse
):
    table = warehouse.keyed_table("t")
    table.replace(frame(spark, "_id string, n int", [("a", 1), ("b", None), ("c", -3)]))
    initial_version = table.version()
    assert table.changed_since(initial_version) is None
    table.revise(None, lambda df: df.withColumn("n", F.abs("n")), "absolute")
    assert collect_sorted_tuples(table.read_written("absolute")) == [("c", 3)]
    assert collect_sorted_tuples(table.changed_since(initial_version)) == [
        ("c", -3),
        ("c", 3),
    ]


def test_scratch_files_are_written_under_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
    assert scratch_folder(spark, "test") != scratch_folder(spark, "test")


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master, applicationId="a", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_folder(make_stub_session("local[2]"), "test").startswith("file://")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "test")
