"""Tests that streaming jobs recover from a stop at any point and handle out-of-order data."""

from __future__ import annotations

from datetime import datetime

import pytest
from caseloom.model.entities import REQUESTS
from caseloom.model.schemas import SCHEMAS
from caseloom.session import STATE_SETTINGS
from caseloom.sources.collections import Source
from caseloom.streaming import documents, progress
from caseloom.streaming.replay import backfill, run_available_now, replay
from caseloom.streaming.sinks import LiveTable
from tests.support import frame, reading, collect_sorted_tuples


class FileStreamHarness:
    """Append test rows to a Parquet folder and expose it as a streaming source."""

    def __init__(self, spark, folder, collection: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = SCHEMAS[collection]

    def deliver(self, *rows: dict):
        frame(self.spark, self.schema, list(rows)).write.mode("append").parquet(
            self.folder
        )
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def test_land_documents_deduplicates_across_restarts(spark, warehouse, tmp_path):
    harness = FileStreamHarness(spark, tmp_path / "inbox", "relecturas")
    # The truncated JSON document is synthetic test data.
    valid = reading(1, "avances", {"_id": "v"})
    malformed = reading(2, "avances", '{"_id":')
    run_available_now(
        documents.land_documents(harness.deliver(*[valid] * 40, malformed), warehouse)
    )
    restarted_stream = harness.deliver(
        malformed, valid, reading(0, "peticions", {"_id": "r"})
    )
    run_available_now(documents.land_documents(restarted_stream, warehouse))

    landed_df = documents.read_landed_documents(warehouse)
    assert collect_sorted_tuples(landed_df, "seq", "route") == [
        (0, "peticions"),
        (1, "avances"),
        (2, "quarantine"),
    ]
    assert collect_sorted_tuples(landed_df.filter("seq = 2"), "doc") == [
        (malformed["doc"],)
    ]
    assert any(
        "route=avances/corrida=2025-03-03" in file for file in landed_df.inputFiles()
    )


def test_late_record_can_cause_previously_ignored_update_to_apply(
    spark, make_source, warehouse, tmp_path
):
    initial_request = {
        "_id": "r",
        "urgencia": "first",
        "updatedAt": datetime(2025, 1, 1),
    }
    initial_df = make_source(peticions=[initial_request]).rows(REQUESTS)
    harness = FileStreamHarness(spark, tmp_path / "inbox", "relecturas")

    def upsert_and_get_urgency(seq: int, urgency: str, updated_at: str) -> str:
        document = {"_id": "r", "urgencia": urgency, "updatedAt": updated_at}
        malformed = reading(-seq, "peticions", None)
        stream = harness.deliver(reading(seq, "peticions", document), malformed)
        run_available_now(
            documents.upsert_documents(stream, initial_df, warehouse, REQUESTS)
        )
        [row] = documents.live_table(warehouse, REQUESTS).read().collect()
        return row.urgencia

    assert upsert_and_get_urgency(9, "same stamp", "2025-01-01") == "first"
    assert upsert_and_get_urgency(5, "in between", "2025-01-02") == "same stamp"
    assert collect_sorted_tuples(
        warehouse.report("solicitudes_skipped").read(), "seq"
    ) == [(-9,), (-5,)]


def test_entries_are_buffered_across_restarts_until_request_arrives(
    spark, warehouse, tmp_path
):
    requests = FileStreamHarness(spark, tmp_path / "requests", "peticions")
    entries = FileStreamHarness(spark, tmp_path / "entries", "avances")
    event_times = {
        "at once": datetime(2024, 3, 1, 23),
        "just in time": datetime(2024, 3, 3, 23),
        "too late": datetime(2024, 3, 3, 23, 0, 0, 1),
        "years ahead": datetime(2034, 1, 1),
    }
    early_entries = [
        {"_id": name, "peticion": "r", "fecha": time}
        for name, time in event_times.items()
    ]
    run_available_now(
        progress.pair_timely_follow_ups(
            requests.deliver(), entries.deliver(*early_entries), warehouse
        )
    )
    assert warehouse.read(progress.PENDING_ENTRIES).count() == len(event_times)
    urgent_request = {
        "_id": "r",
        "urgencia": "ALTA",
        "fechaIngreso": event_times["at once"],
    }
    run_available_now(
        progress.pair_timely_follow_ups(
            requests.deliver(urgent_request), entries.deliver(), warehouse
        )
    )
    pairs = collect_sorted_tuples(
        warehouse.read(progress.TIMELY_FOLLOW_UPS), "avance_id", "wait_seconds"
    )
    assert pairs == [("at once", 0), ("just in time", 48 * 3600)]
    checkpoint = warehouse.folder("checkpoints", progress.TIMELY_FOLLOW_UPS)
    state_df = spark.read.load(checkpoint, "statestore")
    assert (state_df.count(), warehouse.read(progress.PENDING_ENTRIES).count()) == (
        1,
        0,
    )


def test_upsert_micro_batch_does_not_scan_warehouse_tables(
    spark, make_source, warehouse, tmp_path, written_plans
):
    initial_df = make_source(peticions=[{"_id": str(n)} for n in range(50)]).rows(
        REQUESTS
    )
    harness = FileStreamHarness(spark, tmp_path / "inbox", "relecturas")
    for seq in range(2):
        written_plans.clear()
        stream = harness.deliver(reading(seq, "peticions", {"_id": f"new {seq}"}))
        run_available_now(
            documents.upsert_documents(stream, initial_df, warehouse, REQUESTS)
        )
    assert written_plans and warehouse.root not in "".join(written_plans)
    assert (
        documents.live_table(warehouse, REQUESTS).table.read_written("batch-1").count()
        == 1
    )


def test_backfill_does_not_modify_caller_session_config(spark, make_source, configure):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({"spark.sql.shuffle.partitions": "500", provider_key: ""})
    spark.conf.unset(provider_key)
    original_config, observed = spark.conf.getAll, []

    def record_config(batch_df, _) -> None:
        observed.append(
            (
                spark.conf.getAll == original_config,
                batch_df.sparkSession.conf.get(provider_key),
            )
        )

    source = make_source(avances=[{"_id": "v"}])
    backfill(
        source,
        ["avances"],
        lambda stream: stream.writeStream.foreachBatch(record_config),
    )
    assert observed == [(True, STATE_SETTINGS[provider_key])]


def test_live_table_compaction_preserves_rows(spark, warehouse):
    live_table = LiveTable(warehouse.table("live"), ["key"], max_updates=2)
    for batch_id in range(6):
        live_table.update(
            frame(
                spark, "key int, n int", [(None, batch_id), (batch_id // 2, batch_id)]
            ),
            batch_id,
        )
        assert len(live_table.table.folders()) <= 2
    live_table.update(frame(spark, "key int, n int", [(None, -1)]), 5)
    assert collect_sorted_tuples(live_table.read()) == [
        (None, 5),
        (0, 1),
        (1, 3),
        (2, 5),
    ]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, file_count):
    source = Source(spark, str(tmp_path))
    entries_df = frame(spark, SCHEMAS["avances"], [{"_id": str(n)} for n in range(30)])
    entries_df.repartition(file_count).write.parquet(source.path("avances"))
    batches = []
    writer = replay(source, "avances").writeStream
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: batches.append([r._id for r in batch_df.collect()])
        )
    )
    assert len(batches) == 3
    assert sorted(int(entry_id) for batch in batches for entry_id in batch) == list(
        range(30)
    )
