"""Tests that nightly incremental loads write only changed rows and match a full rebuild."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caseloom.marts import demographics, interventions
from caseloom.model.entities import KEYED_TABLES, REQUESTS
from caseloom.model.schemas import SCHEMAS
from caseloom.plans.deletions import apply_deletions, find_deletions
from caseloom.plans.extract import stage_collections, read_staged_full_extract
from caseloom.plans.load import merge_documents, seed_tables
from caseloom.plans.nightly import split_by_night
from caseloom.plans.people import store_links
from caseloom.plans.refresh import (
    REQUEST_ID_COLUMNS,
    merge_staged,
    rebuild_marts,
    refresh_warehouse,
    stage_documents,
)
from caseloom.plans.requests import store_labels
from caseloom.plans.sync import sync_nights
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse
from tests.scenarios import MessyDataGenerator, build_three_request_scenario
from tests.support import (
    SimulatedCrash,
    frame,
    reading,
    collect_rows,
    collect_sorted_tuples,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def snapshot_tables(warehouse: Warehouse, tables=REQUEST_ID_COLUMNS) -> dict:
    return {table: collect_rows(warehouse.read(table)) for table in tables}


def count_rows_on_disk(warehouse: Warehouse) -> Counter:
    counts = Counter()
    for file in Path(warehouse.folder("tables")).glob("*/*/*.parquet"):
        counts[file.parents[1].name] += pq.read_metadata(file).num_rows
    return counts


def build_derived_tables(source: Source, warehouse: Warehouse) -> None:
    store_links(warehouse, source.dimension)
    store_labels(warehouse, source.dimension, source.read("unidades"))


def test_incremental_refresh_matches_full_rebuild(
    spark, make_source, tmp_path, stop_at
):
    source = make_source(**MessyDataGenerator(seed=3).collections())
    incremental, full = (
        Warehouse(spark, str(tmp_path / name)) for name in ("touched", "whole")
    )
    for warehouse in (incremental, full):
        refresh_warehouse(source, warehouse, "first")
    crash_points = ["tables/metadatos", "-derived", f"tables/{demographics.TABLE}"]
    for (run_date, changes_df), crash_point in zip(
        split_by_night(source.read("relecturas")), crash_points, strict=True
    ):
        stop_at(crash_point)
        with pytest.raises(SimulatedCrash):
            refresh_warehouse(
                source, incremental, str(run_date), changes_df, incremental=True
            )
        refresh_warehouse(
            source, incremental, str(run_date), changes_df, incremental=True
        )
        merge_staged(full, stage_documents(source, full, changes_df))
        build_derived_tables(source, full)
    rebuild_marts(full)
    assert snapshot_tables(incremental) == snapshot_tables(full)


def test_refresh_writes_only_affected_rows_and_updates_marts(
    spark, make_source, warehouse
):
    source = make_source(**build_three_request_scenario())
    refresh_warehouse(source, warehouse, "first")

    def refresh_and_count_writes(
        run_id: str, *changes: dict, lookups: Source = source
    ) -> dict[str, int]:
        counts_before = count_rows_on_disk(warehouse)
        changes_df = frame(spark, SCHEMAS["relecturas"], list(changes))
        refresh_warehouse(lookups, warehouse, run_id, changes_df, incremental=True)
        return count_rows_on_disk(warehouse) - counts_before

    assert refresh_and_count_writes("stray", reading(1, "avances", {"_id": "v9"})) == {
        "avances": 1
    }
    assert refresh_and_count_writes("same", reading(2, "avances", {"_id": "v9"})) == {}

    written = refresh_and_count_writes(
        "moved", reading(3, "avances", {"_id": "v3", "peticion": "r1"})
    )
    assert (written["avances"], written["solicitudes"], written.get("afectada")) == (
        1,
        1,
        None,
    )
    columns = ["id_solicitud", "tipo_intervencion", "nombre_usuario"]
    assert collect_sorted_tuples(warehouse.read(interventions.TABLE), *columns) == [
        ("r2", "Carga", "Ana")
    ]

    updated_scenario = build_three_request_scenario()
    updated_scenario["usuarios"][0]["nombre"] = "Eva"
    refresh_and_count_writes("renamed", lookups=make_source(**updated_scenario))
    assert collect_sorted_tuples(warehouse.read(interventions.TABLE), *columns) == [
        ("r2", "Carga", "Eva")
    ]
    incremental_snapshot = snapshot_tables(warehouse)
    build_derived_tables(make_source(**updated_scenario), warehouse)
    rebuild_marts(warehouse)
    assert snapshot_tables(warehouse) == incremental_snapshot


def test_deletions_remove_rows_and_references_and_update_marts(
    spark, make_source, warehouse, stop_at
):
    source = make_source(**build_three_request_scenario())
    refresh_warehouse(source, warehouse, "first")
    deleted_keys = [
        ("peticions", "r1"),
        ("avances", "v3"),
        ("personaafectadas", "p3"),
        ("avances", "v4"),
    ]
    changes = [
        reading(n, c, {"_id": i, "deletedAt": "2025-03-01"})
        for n, (c, i) in enumerate(deleted_keys)
    ]
    changes.append(reading(9, "avances", {"_id": "v4", "deletedAt": "junk"}))
    changes_df = frame(spark, SCHEMAS["relecturas"], changes)

    stop_at("tables/solicitudes")
    with pytest.raises(SimulatedCrash):
        apply_deletions(warehouse, find_deletions(changes_df))
    apply_deletions(warehouse, find_deletions(changes_df))
    columns = ["_id", "afectadas_ids", "afectadas", "afectada_id_single", "subtipo"]
    assert collect_sorted_tuples(warehouse.read("solicitudes"), *columns) == [
        ("r2", "p2", ["p2"], None, "Turno"),
        ("r3", "", [], None, "Salud"),
    ]
    key_columns = ["_id", "solicitud_id"]
    assert collect_sorted_tuples(warehouse.read("avances"), *key_columns) == [
        ("v1", None),
        ("v2", None),
        ("v4", "r2"),
    ]
    assert collect_sorted_tuples(warehouse.read("afectada"), *key_columns) == [
        ("p1", None),
        ("p2", "r2"),
    ]
    assert set(collect_sorted_tuples(warehouse.read("metadatos"), "avance_id")) == {
        ("v1",),
        ("v2",),
    }

    snapshot = snapshot_tables(warehouse, KEYED_TABLES)
    row_counts = count_rows_on_disk(warehouse)
    apply_deletions(warehouse, find_deletions(changes_df))
    assert (
        snapshot_tables(warehouse, KEYED_TABLES),
        count_rows_on_disk(warehouse),
    ) == (snapshot, row_counts)
    refresh_warehouse(source, warehouse, "next", changes_df.limit(0), incremental=True)
    mart_df = warehouse.read(demographics.TABLE)
    assert collect_sorted_tuples(mart_df, "id_solicitud", "id_afectada") == [
        ("r2", "p2")
    ]


def test_incremental_load_matches_full_load(spark, make_source, tmp_path):
    def make_request(request_id: str, urgency: str, day: int) -> dict:
        return {
            "_id": request_id,
            "urgencia": urgency,
            "updatedAt": datetime(2025, 1, day),
        }

    unchanged = make_request("a", "Baja", 1)
    old_source = make_source(peticions=[unchanged, make_request("b", "Baja", 2)])
    new_source = make_source(
        peticions=[unchanged, make_request("b", "Alta", 5), make_request("c", "", 6)]
    )
    results = []
    for predicate, expected_count in [(None, 3), ("updatedAt > '2025-01-02'", 2)]:
        warehouse = Warehouse(spark, str(tmp_path / str(expected_count)))
        seed_tables(old_source, warehouse, [REQUESTS])
        stage_collections(new_source, warehouse, ["peticions"], where=predicate)
        assert (
            merge_documents(warehouse, read_staged_full_extract(warehouse, REQUESTS))
            == expected_count
        )
        results.append(collect_rows(warehouse.read(REQUESTS.table)))
    assert results[0] == results[1]


@pytest.mark.parametrize("published", [False, True])
def test_sync_filters_by_watermark_and_recovers_from_a_crash(
    make_source, warehouse, stop_at, published
):
    changes = [
        ("a", "2025-01-03", MONDAY),
        ("back-dated", "2025-01-01", MONDAY),
        ("at the mark", "2025-01-01T21:00-03:00", MONDAY),
        ("a", "2025-01-02T12:00", TUESDAY),
        ("unstamped", "junk", TUESDAY),
    ]
    source = make_source(
        peticions=[{"_id": "a", "updatedAt": datetime(2025, 1, 2)}, {"_id": "old"}],
        relecturas=[
            reading(
                seq, "peticions", {"_id": request_id, "updatedAt": updated_at}, run_date
            )
            for seq, (request_id, updated_at, run_date) in [*enumerate(changes)] * 2
        ],
    )
    seed_tables(source, warehouse, [REQUESTS])
    stop_at(f"sync-{MONDAY}", published)
    with pytest.raises(SimulatedCrash):
        sync_nights(source.read("relecturas"), warehouse, REQUESTS)
    sync_nights(source.read("relecturas"), warehouse, REQUESTS)
    load_dates = dict(
        collect_sorted_tuples(warehouse.read(REQUESTS.table), "_id", "loaded_on")
    )
    assert load_dates == {
        "a": MONDAY,
        "at the mark": MONDAY,
        "old": None,
        "unstamped": TUESDAY,
    }
    assert collect_sorted_tuples(
        warehouse.report(f"solicitudes_{MONDAY}_files").read(), "submitted"
    ) == [(2,)]
