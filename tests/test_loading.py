"""Tests for staging, loading and crash recovery. Malformed documents are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseloom.model.dimensions import DIMENSIONS, USERS, Dimension
from caseloom.model.entities import PROGRESS, REQUESTS
from caseloom.model.schemas import SCHEMAS, texts
from caseloom.plans.attributes import merge_attributes
from caseloom.plans.dimensions import reload_dimensions
from caseloom.plans.extract import stage_collections, read_staged_full_extract
from caseloom.plans.handoff import export_multi_person_requests, import_pairs
from caseloom.plans.ledger import NightlyLoad
from caseloom.plans.load import merge_documents, reload_tables, seed_tables
from caseloom.plans.nightly import (
    read_quarantined_readings,
    stage_readings,
    staged_readings,
)
from caseloom.plans.patches import apply_patches, list_fields
from caseloom.plans.people import AS_AFFECTED
from tests.scenarios import element
from tests.support import SimulatedCrash, frame, reading, collect_sorted_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_staging_keeps_extra_fields_and_is_overwritten_by_empty_extract(
    make_source, warehouse
):
    source = make_source(avances=[{"_id": "v", "metadatos": [element("e", "m")]}])
    stage_collections(source, warehouse)
    staged = read_staged_full_extract(warehouse, PROGRESS).rows
    assert collect_sorted_tuples(staged, "cantidad_metadatos", "metadatos.tipo") == [
        ("1", ["m"])
    ]

    stage_collections(make_source(), warehouse, ["avances"])
    assert read_staged_full_extract(warehouse, PROGRESS).rows.count() == 0
    with pytest.raises(ValueError, match="collection"):
        stage_collections(source, warehouse, [""])


def test_custom_column_is_staged_and_loaded(make_source, warehouse):
    entity = REQUESTS.with_column("lugar_mayusculas", "lugar.nombre", F.upper)
    source = make_source(peticions=[{"_id": "r", "lugar": {"nombre": "Azul"}}])
    stage_collections(source, warehouse, [entity])
    merge_documents(warehouse, read_staged_full_extract(warehouse, entity))
    assert collect_sorted_tuples(
        warehouse.read("solicitudes"), "lugar", "lugar_mayusculas"
    ) == [("Azul", "AZUL")]


def test_staging_counts_reconcile_with_input_rows(spark, warehouse):
    readings = [
        *[reading(1, "avances", {"_id": "v"})] * 3,
        reading(2, "avances", {"_id": {"$oid": "v"}, "fecha": "ayer"}),
        reading(3, "avances", '{"_id":"v"'),
        reading(4, "avances", {"_ID": "v"}),
        reading(5, "../otras", {"_id": "x"}),
    ]
    reconciliation = stage_readings(
        frame(spark, SCHEMAS["relecturas"], readings), warehouse
    )
    assert collect_sorted_tuples(reconciliation) == [
        ("../otras", MONDAY, 1, 0, 0, 1, 0, 0),
        ("avances", MONDAY, 6, 2, 1, 1, 2, 1),
    ]
    assert collect_sorted_tuples(
        staged_readings(warehouse, PROGRESS).rows, "seq", "_id"
    ) == [(1, "v"), (2, "v")]
    assert collect_sorted_tuples(
        read_quarantined_readings(warehouse), "seq", "reason"
    ) == [
        (3, "unreadable"),
        (4, "keyless"),
        (5, "unknown_collection"),
    ]


def test_restaging_overwrites_only_the_same_run_date(spark, warehouse):
    def stage(*readings: dict) -> None:
        stage_readings(frame(spark, SCHEMAS["relecturas"], list(readings)), warehouse)

    stage(
        reading(1, "avances", {"_id": "a"}, MONDAY),
        reading(2, "avances", None, MONDAY),
        reading(3, "avances", {"_id": "b"}, TUESDAY),
        reading(4, "avances", None, TUESDAY),
        reading(5, "peticions", {"_id": "r"}, TUESDAY),
    )
    stage(reading(6, "avances", {"_id": "c"}, TUESDAY))
    staged = staged_readings(warehouse, PROGRESS).rows
    assert collect_sorted_tuples(staged, "_id", "corrida") == [
        ("a", MONDAY),
        ("c", TUESDAY),
    ]
    assert staged_readings(warehouse, REQUESTS).rows.count() == 0
    assert collect_sorted_tuples(read_quarantined_readings(warehouse), "seq") == [(2,)]


def test_merge_reports_row_counts_and_keeps_target_only_columns(
    make_source, warehouse, stop_at
):
    source = make_source(
        peticions=[{"_id": "r", "urgencia": "Baja", "updatedAt": datetime(2025, 1, 1)}],
        relecturas=[
            reading(1, "peticions", {"_id": "r", "updatedAt": "2025-01-02"}, MONDAY),
            reading(2, "peticions", {"_id": "s", "urgencia": "Alta"}, TUESDAY),
        ],
    )
    seed_tables(source, warehouse, [REQUESTS])
    table = warehouse.table(REQUESTS.table)
    table.update(lambda df: df.withColumn("label", F.lit("kept")))
    folders_before = table.folders()
    assert merge_documents(warehouse, staged_readings(warehouse, REQUESTS)) == 0
    assert table.folders() == folders_before

    stop_at("tables/solicitudes")
    with pytest.raises(SimulatedCrash):
        reload_tables(source, warehouse, [REQUESTS])
    assert collect_sorted_tuples(table.read(), "_id", "urgencia") == [("r", "Baja")]
    for _ in range(2):
        assert merge_documents(warehouse, staged_readings(warehouse, REQUESTS)) == 2
        merged = collect_sorted_tuples(table.read(), "_id", "urgencia", "label")
        assert merged == [("r", None, "kept"), ("s", "Alta", None)]
    assert collect_sorted_tuples(
        warehouse.report("solicitudes_files").read(), "submitted"
    ) == [(1,), (1,)]


def test_attributes_without_id_or_type_are_rejected(make_source, warehouse):
    first_attribute = element("e", "m", "first", "2024-03-01")
    source = make_source(
        avances=[
            {
                "_id": "v2",
                "metadatos": [element("e", "m", "last"), element("f", None), None],
            },
            {"_id": "v1", "metadatos": [element(None, "m"), first_attribute]},
        ]
    )
    stage_collections(source, warehouse, ["avances"])
    for _ in range(2):
        assert (
            merge_attributes(warehouse, read_staged_full_extract(warehouse, PROGRESS))
            == 2
        )
        assert collect_sorted_tuples(warehouse.read("metadatos")) == [
            ("e", "v1", "m", "last", None)
        ]
        rejected = collect_sorted_tuples(
            warehouse.report("metadatos_rejected").read(), "avance_id", "ordinal"
        )
        assert rejected == [("v1", 1), ("v2", 2), ("v2", 3)]


@pytest.mark.parametrize(
    "marker, published",
    [
        ("avances/000002", False),
        ("avances/000002", True),
        ("avances_ledger/000001", False),
        ("avances_ledger/000001", True),
        ("avances_ledger/000002", False),
    ],
)
def test_nightly_load_recovers_from_crash_at_any_commit(
    make_source, warehouse, stop_at, marker, published
):
    source = make_source(
        avances=[{"_id": "a"}],
        relecturas=[
            reading(2, "avances", {"_id": "b", "estado": "second"}, MONDAY),
            reading(1, "avances", {"_id": "b", "estado": "first"}, MONDAY),
            reading(3, "avances", {"_id": "a", "estado": "third"}, TUESDAY),
            reading(0, "avances", {"_id": "b", "estado": "outdone"}, TUESDAY),
        ],
    )
    seed_tables(source, warehouse, [PROGRESS])
    stage_readings(source.read("relecturas"), warehouse, [PROGRESS])
    stop_at(marker, published)
    with pytest.raises(SimulatedCrash):
        NightlyLoad(warehouse, PROGRESS).run()

    restarted = NightlyLoad(warehouse, PROGRESS)
    assert collect_sorted_tuples(restarted.run()) == [
        (MONDAY, 2, 1, 1, 2),
        (TUESDAY, 2, 0, 2, 2),
    ]
    assert collect_sorted_tuples(restarted.table.read(), "_id", "estado") == [
        ("a", "third"),
        ("b", "second"),
    ]
    assert restarted.pending() == []


def test_areas_are_stored_in_topological_order_and_cycles_are_reported(
    make_source, warehouse
):
    parents = {
        "a": "b",
        "b": "c",
        "c": None,
        "d": "unknown",
        "x": "y",
        "y": "x",
        "0": "x",
    }
    source = make_source(
        areas=[
            {"_id": area_id, "parent": parent_id}
            for area_id, parent_id in parents.items()
        ]
    )
    reload_dimensions(source, warehouse, DIMENSIONS[:1])
    [folder] = warehouse.table("areas").folders()
    assert pq.read_table(folder)["_id"].to_pylist() == list("cbad0xy")
    assert collect_sorted_tuples(warehouse.report("areas_loops").read()) == list(
        zip("0xy")
    )


def test_reload_overwrites_dimensions_and_truncates_only_dependents(
    spark, make_source, warehouse
):
    for name in ("listed", "unlisted"):
        warehouse.table(name).replace(spark.range(3))
    dimension = Dimension("agrupamientos", "agrupamiento", texts("_id", "Sigla"))
    catalog = [{"_id": "k", "coleccion": "agrupamientos", "nombre": "dropped"}]
    source = make_source(usuarios=[{"_id": "u"}], catalogos=catalog)
    reload_dimensions(source, warehouse, [USERS, dimension])
    assert collect_sorted_tuples(warehouse.read("agrupamiento"), "_id", "sigla") == [
        ("k", None)
    ]

    reload_dimensions(make_source(), warehouse, [USERS], dependents=["listed"])
    tables = ["usuarios", "agrupamiento", "listed", "unlisted"]
    assert [warehouse.read(name).count() for name in tables] == [0, 1, 0, 3]


def test_malformed_handoff_lines_are_skipped_and_counted(spark, make_source, tmp_path):
    people_by_request = {"r1": ["a", None, " b", ""], "r2": ["a", None], "r3": None}
    source = make_source(
        peticions=[
            {"_id": request_id, "afectadas": ids}
            for request_id, ids in people_by_request.items()
        ]
    )
    folder = str(tmp_path / "export")
    export_multi_person_requests(source.rows(REQUESTS), AS_AFFECTED, folder)
    Path(folder, "junk.json").write_bytes(
        b'{"_id":"r9","afectadas_ids":"x,y"\n[]\n\xff\xfe\n'
    )
    pairs, skipped_count = import_pairs(spark, AS_AFFECTED, folder)
    assert collect_sorted_tuples(pairs) == [
        ("afectada", "r1", *token) for token in enumerate(["a", " b", ""], 1)
    ]
    assert skipped_count == 3


def test_patch_results_are_independent_of_batching(spark, warehouse):
    def apply_batch(*patches: tuple) -> int:
        return apply_patches(
            warehouse, "registro", frame(spark, SCHEMAS["parches"], list(patches))
        )

    assert (
        apply_batch(
            (5, '{"id_unico":"k","b":null,"c":{"z":1, "a":[2]}}'), (6, '{"id_unico":7}')
        )
        == 1
    )
    assert (
        apply_batch(
            (1, '{"id_unico":"k","a":1,"b":2,"A":"\\u00f1"}'), (2, '{"id_unico":"n"}')
        )
        == 0
    )
    assert warehouse.read("registro").count() == 2
    assert collect_sorted_tuples(list_fields(warehouse.read("registro"))) == [
        ("k", "A", "string", "ñ", 1),
        ("k", "a", "number", "1", 1),
        ("k", "b", "null", None, 5),
        ("k", "c", "object", '{"z":1,"a":[2]}', 5),
        ("k", "id_unico", "string", "k", 5),
        ("n", "id_unico", "string", "n", 2),
    ]
