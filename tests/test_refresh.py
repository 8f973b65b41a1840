"""End-to-end tests of the nightly job, from documents to marts, against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from caseloom.cli import main
from caseloom.marts import benefits, demographics, interventions
from caseloom.model.schemas import SCHEMAS
from caseloom.plans.refresh import REQUEST_ID_COLUMNS, refresh_warehouse, table_sizes
from caseloom.sources.buckets import BUCKET_BYTES_SETTING
from caseloom.sources.collections import Source
from caseloom.sources.json_files import write_json_lines
from caseloom.sources.tables import Warehouse
from tests.scenarios import build_three_request_scenario
from tests.support import (
    SimulatedCrash,
    get_data_folder,
    compute_expected_rows,
    reading,
    collect_rows,
    collect_sorted_tuples,
    write_source,
)

LATER_UPDATES = [
    reading(
        1,
        "peticions",
        {"_id": "r1", "area": "gone", "tipo": "T0", "updatedAt": "2025-03-03"},
    ),
    reading(2, "avances", {"_id": "v2", "peticion": "r1", "metadatos": []}),
]


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {table: collect_rows(warehouse.read(table)) for table in REQUEST_ID_COLUMNS}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Source:
    folder = tmp_path_factory.mktemp("source")
    return Source(
        spark,
        write_source(
            folder, **build_three_request_scenario(), relecturas=LATER_UPDATES
        ),
    )


@pytest.fixture(scope="module")
def runs(spark, source, tmp_path_factory) -> list[dict]:
    """Return table snapshots after a full load and an incremental load, both run via the CLI."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    snapshots = []
    command = ["refresh", "--source", source.folder, "--warehouse", warehouse.root]
    for arguments in (
        ["--run-id", "first"],
        ["--run-id", "second", "--nights", "2025-03-03"],
    ):
        main([*command, *arguments])
        table_names = [*REQUEST_ID_COLUMNS, "entidadesjuridicas"]
        snapshots.append({name: warehouse.read(name) for name in table_names})
    return snapshots


def test_requests_are_enriched_with_creator_and_labels(runs):
    columns = ["_id", "usuario_carga", "tipo", "subtipo", "afectada_id_single"]
    assert collect_sorted_tuples(runs[0]["solicitudes"], *columns) == [
        ("r1", "Leo ", "Salud", "Turno", "p1"),
        ("r2", "Leo ", "Salud", "Turno", None),
        ("r3", "Ana Paz", None, "Salud", "p3"),
    ]
    assert collect_sorted_tuples(
        runs[0]["entidadesjuridicas"], "departamento_judicial"
    ) == [("Azul",)]


def test_multi_person_request_takes_precedence_and_gender_requires_known_id_type(runs):
    assert collect_sorted_tuples(
        runs[0]["afectada"], "_id", "solicitud_id", "genero", "rango_etario"
    ) == [
        ("p1", "r1", "X", "Menor de 18"),
        ("p2", "r2", None, "Menor de 18"),
        ("p3", "r2", None, "Mayores a 51"),
    ]


def test_marts_contain_expected_rows(runs):
    row_counts = (
        runs[0][demographics.TABLE].groupBy("id_solicitud", "id_afectada").count()
    )
    assert collect_sorted_tuples(row_counts) == [
        ("r1", "p1", 5),
        ("r2", "p2", 3),
        ("r2", "p3", 3),
    ]

    intake_date = datetime(2023, 5, 2)
    progress_date = datetime(2023, 6, 1)
    assert collect_sorted_tuples(runs[0][interventions.TABLE]) == [
        ("r2", "U2", intake_date, "Carga", None, "Leo", "Salud", "Turno"),
        ("r2", "U2", progress_date, "Informe", None, "Leo", "Aval de traslado", None),
        ("r2", "U2", progress_date, "Reiteratorio", None, "Leo", "Salud", "Turno"),
    ]

    benefit = "Libertad condicional"
    shared_values = (date(2024, 1, 31), None, "17")
    assert collect_sorted_tuples(runs[0][benefits.TABLE]) == [
        ("r1", "Tipo de beneficio", None, None, None, *shared_values),
        (
            "r1",
            "Tipo de beneficio",
            benefit,
            f"Resultado: {benefit}",
            "Favorable",
            *shared_values,
        ),
    ]


def test_reload_preserves_existing_labels_links_and_attributes(runs):
    reloaded = runs[1]["solicitudes"].filter("_id = 'r1'")
    columns = [
        "area_id",
        "area",
        "tipo",
        "subtipo",
        "afectadas_ids",
        "afectada_id_single",
    ]
    assert collect_sorted_tuples(reloaded, *columns) == [
        ("gone", "Mesa", None, "Salud", "", "p1")
    ]
    for table in ("afectada", "metadatos", benefits.TABLE):
        assert collect_sorted_tuples(runs[1][table]) == collect_sorted_tuples(
            runs[0][table]
        )


def test_refresh_recovers_from_crash_in_every_stage(runs, source, warehouse, stop_at):
    refresh_warehouse(source, warehouse, "first")
    warehouse.table("canal").update(lambda df: df.limit(0))
    mart_folders_before = warehouse.table(benefits.TABLE).folders()
    for table in ("canal", "avances", "responsable", "solicitudes/000004"):
        stop_at(f"tables/{table}")
        with pytest.raises(SimulatedCrash):
            refresh_warehouse(source, warehouse, "second", source.read("relecturas"))
        assert table_sizes(warehouse).count() == len(REQUEST_ID_COLUMNS)
        assert warehouse.table(benefits.TABLE).folders() == mart_folders_before

    refresh_warehouse(source, warehouse, "second", source.read("relecturas"))
    assert snapshot_tables(warehouse) == {
        name: collect_rows(runs[1][name]) for name in REQUEST_ID_COLUMNS
    }


def test_json_and_parquet_sources_produce_same_tables(
    spark, runs, source, warehouse, tmp_path
):
    exports = Source(spark, str(tmp_path / "exports"), "json")
    for collection in SCHEMAS:
        write_json_lines(source.read(collection), exports.path(collection))
    refresh_warehouse(exports, warehouse, "first")
    refresh_warehouse(exports, warehouse, "second", exports.read("relecturas"))
    assert snapshot_tables(warehouse) == {
        name: collect_rows(runs[1][name]) for name in REQUEST_ID_COLUMNS
    }


def test_invalid_run_id_is_rejected_before_any_write(source, warehouse):
    with pytest.raises(ValueError, match="label"):
        refresh_warehouse(source, warehouse, "3/3/2025")
    assert not Path(warehouse.root).exists()


def test_bucketed_tables_have_expected_row_counts(spark, configure, warehouse):
    configure({BUCKET_BYTES_SETTING: "30000"})
    source = Source(spark, get_data_folder("sf0.01"))
    refresh_warehouse(source, warehouse, "first")
    refresh_warehouse(source, warehouse, "second", source.read("relecturas"))
    assert sum(
        "-whole-" in file for file in warehouse.read("avances").inputFiles()
    ) in (16, 32)
    expected = compute_expected_rows(source.folder, "warehouse_refresh").counts
    assert collect_sorted_tuples(table_sizes(warehouse)) == sorted(
        row[1:] for row in expected if row[0] == 2
    )


def test_marts_respect_custom_parameters(spark, source):
    early_cutoff_mart = interventions.interventions_mart(
        spark, source.folder, cutoff=date(2023, 5, 1), carry_detail=True
    )
    assert collect_sorted_tuples(
        early_cutoff_mart, "id_solicitud", "tipo_intervencion", "detalle", "subtipo"
    ) == [
        ("r2", "Carga", None, "Turno"),
        ("r2", "Informe", "Unidad 9", "Unidad 9"),
        ("r2", "Reiteratorio", None, "Turno"),
        ("r3", "Carga", None, "Salud"),
    ]
    other_area_mart = interventions.interventions_mart(
        spark, source.folder, area="Mesa"
    )
    assert collect_sorted_tuples(other_area_mart, "id_solicitud") == [("r1",)]
    assert (
        benefits.benefits_mart(spark, source.folder, parent_areas=["Mesa"]).count() == 0
    )


def test_cli_lists_and_runs_queries(spark, source, tmp_path, capsys):
    main(["list"])
    assert "benefits_mart " in capsys.readouterr().out
    main(
        [
            "run",
            "benefits_mart",
            "--source",
            source.folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
