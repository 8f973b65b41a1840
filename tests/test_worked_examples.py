"""Tests for reports and audits against hand-computed results for four requests and one later nightly load."""

from __future__ import annotations

from datetime import date

import pytest

from caseloom.catalog import all_queries
from caseloom.model.vocabulary import BENEFIT_PARENT_AREAS, INTERVENTION_AREA
from tests.scenarios import catalog, element, build_three_request_scenario
from tests.support import (
    RUN_DATE,
    in_order,
    reading,
    collect_sorted_tuples,
    write_source,
)

BENEFIT = "Libertad condicional"

# Query name -> (filter predicate, columns to compare, expected rows).
EXPECTED = {
    "relabel_requests_star": (
        "_id != 'r2'",
        "_id area parent_area tipo subtipo usuario_carga area_carga",
        [
            (
                "r1",
                "Mesa",
                BENEFIT_PARENT_AREAS[0],
                "Salud",
                "Turno",
                "Ana Paz",
                "Mesa",
            ),
            ("r3", INTERVENTION_AREA, None, None, "Salud", "Ana Paz", "Mesa"),
            ("r4", None, None, None, "Salud", " ", None),
        ],
    ),
    # r1 is reloaded with a top-level type and no intake date; r2's urgency update has a stale timestamp.
    "refresh_mart_attributes": (
        "true",
        "id_solicitud tipo subtipo urgencia",
        [("r1", None, "Salud", "Alta")] * 5 + [("r2", "Salud", "Turno", None)] * 6,
    ),
    "incremental_mart_refresh": (
        "tabla = 'beneficios_af'",
        "id_solicitud pedido resultado numero_acta",
        [("r1", None, None, None), ("r1", BENEFIT, "Favorable", None)],
    ),
    "benefit_outcome_rates": (
        "true",
        "intake_year pedido resultado benefits share share_of_answered",
        [(2024, None, None, 1, 1.0, None), (2024, BENEFIT, "Favorable", 1, 1.0, 1.0)],
    ),
    "benefit_turnaround": (
        "pedido IS NOT NULL",
        "stage undated measured median_days",
        [
            ("acta_to_spb", 1, 0, None),
            ("intake_to_acta", 0, 1, 21),
            ("intake_to_spb", 1, 0, None),
        ],
    ),
    "benefits_mart_changes": (
        "true",
        "pedido change_kind resultado previous_resultado fecha_acta",
        [
            (None, "changed", None, None, None),
            (BENEFIT, "changed", "Denegado", "Favorable", None),
        ],
    ),
    "column_quality_profile": (
        "campo IN ('edad', 'nombre')",
        "campo null_values filled_values distinct_values max_length top_value top_count",
        [("edad", 0, 3, 3, 7, "51", 1), ("nombre", 3, 0, 0, None, None, None)],
    ),
    "contested_person_links": (
        "true",
        "persona_id solicitud_id winner_id claims request_vanishes",
        [("p3", "r3", "r2", 2, True)],
    ),
    "deleted_documents_kept": (
        "true",
        "_id mart mart_rows",
        [
            ("p1", "da_afectadaedadgenero", 5),
            ("v3", "da_afectadaedadgenero", 4),
            ("v3", "intervenciones_poblacion", 2),
        ],
    ),
    "demographics_cube": (
        "rolled_up IN (7, 15)",
        "rolled_up rango_etario people requests",
        [(7, "Mayores a 51", 1, 1), (7, "Menor de 18", 2, 2), (15, None, 3, 2)],
    ),
    "document_schema_drift": (
        "coleccion = 'avances' AND campo != 'peticion'",
        "campo kind doc_count share",
        [
            ("_id", "object_id", 1, 0.5),
            ("_id", "string", 1, 0.5),
            ("deletedAt", "string", 1, 0.5),
            ("metadatos", "array", 1, 0.5),
        ],
    ),
    "frequent_metadata_values": (
        "true",
        "tipo detalle occurrences type_total",
        [
            ("m0", BENEFIT, 1, 1),
            ("m1", "Favorable", 1, 1),
            ("m6", "17", 1, 1),
            ("m7", "Unidad 9", 1, 1),
        ],
    ),
    "institution_mentions": (
        "true",
        "institucion intake_year mentions requests people repeat_people repeat_people_active",
        [("Servicio", 2024, 2, 2, 1, 1, 1)],
    ),
    "interventions_by_user_month": (
        "true",
        "month_start nombre_usuario cargas informes reiteratorios requests month_rank",
        [
            (date(2023, 5, 1), "Leo", 1, 0, 0, 1, 1),
            (date(2023, 6, 1), "Leo", 0, 1, 1, 1, 1),
        ],
    ),
    "load_change_audit": (
        "true",
        "coleccion submitted inserted blocked unchanged advanced rolled_back",
        [
            ("personaafectadas", 1, 0, 1, 0, 0, 0),
            ("peticions", 2, 0, 0, 1, 1, 0),
            ("solicitantes", 1, 1, 0, 0, 0, 0),
        ],
    ),
    "load_counts": (
        "source_file LIKE '%/staging/full/avances/%'",
        "tabla submitted table_total",
        [("avances", 4, 4), ("metadatos", 7, 7)],
    ),
    "metadata_date_audit": (
        "true",
        "origin parent_id ordinal problem",
        [("peticions", "r4", 1, "unknown_type"), ("peticions", "r4", 2, "bad_date")],
    ),
    "orphan_reference_audit": (
        "orphan_refs > 0",
        "campo refs null_refs orphan_refs distinct_orphans",
        [
            ("responsables", 6, 1, 2, 1),
            ("tipoIdentificacionId", 3, 0, 1, 1),
            ("usuario", 4, 0, 1, 1),
        ],
    ),
    "reconcile_warehouse": (
        "true",
        "_id campo stored_value source_value reason",
        [("r2", "urgencia", None, "Baja", "same_stamp")],
    ),
    "request_status_audit": (
        "true",
        "_id avance_id state_differs date_differs",
        [("r1", "v2", True, True), ("r2", "v3", False, True)],
    ),
    "request_version_history": (
        "_id < 'r3'",
        "_id version_number subtipo_id valid_from valid_to is_current",
        [
            ("r1", 1, "T1", None, RUN_DATE, False),
            ("r1", 2, "T0", RUN_DATE, None, True),
            ("r2", 1, "T1", None, None, True),
        ],
    ),
    "shared_attribute_ids": (
        "true",
        "_id kept_under values_from entries",
        [("v1-2", "v1", "v2", 2)],
    ),
    "status_transitions": (
        "true",
        "from_state to_state transitions probability mean_seconds",
        [(None, "Finalizada", 1, 1.0, 21 * 24 * 3600.0)],
    ),
    "top_subtypes_by_complex": (
        "true",
        "complejo intake_year ranking subtipo share",
        [("Sur", 2024, 1, "Salud", 0.5), ("Sur", 2024, 2, "Turno", 0.5)],
    ),
    "unreadable_value_patterns": (
        "true",
        "campo pattern occurrences",
        [("hora", "99h", 1)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    source = build_three_request_scenario()
    first_request = source["peticions"][0]
    first_request |= {"responsables": ["q"], "lugar": {"nombre": "Unidad 1"}}
    invalid_metadata = [
        element("e1", "unknown"),
        element("e2", "m4", None, "2023-02-30"),
    ]
    r4_fields = {
        "_id": "r4",
        "area": None,
        "tipo": "T0",
        "usuario": "gone",
        "hora": "15h",
    }
    r4_arrays = {
        "afectadas": [],
        "responsables": ["q", "q", None, "x", "x"],
        "metadatos": invalid_metadata,
    }
    source["peticions"].append(first_request | r4_fields | r4_arrays)
    source["avances"][1]["estado"] = "E0"
    source["personaresponsables"] = [
        {"_id": "q", "agrupamiento": "K0", "enActividad": True}
    ]
    source["unidades"] = [
        {"nombre": "Unidad 1", "complejo": name} for name in ("Norte", "Sur")
    ]
    source["catalogos"] += [
        *catalog("avanceestados", "E", ["Finalizada"]),
        *catalog("agrupamientos", "K", ["Guardia"], institucion_id=["N0"]),
        *catalog("institucions", "N", ["Servicio"]),
    ]

    soft_delete_fields = {"deletedAt": "2025-03-01"}
    duplicate_id_metadata = [element("v1-2", "m1", "Denegado")]
    unchanged_fields = {
        "area": "A2",
        "tipo": "T1",
        "usuario": "U1",
        "afectadas": ["p2", "p3"],
    }
    updated_fields = {"area": "A1", "tipo": "T0", "urgencia": "Alta"}
    updates = [
        ("peticions", {"_id": "r1", "updatedAt": "2025-03-03", **updated_fields}),
        (
            "peticions",
            {
                "_id": "r2",
                "updatedAt": "2023-05-02",
                "urgencia": "Baja",
                **unchanged_fields,
            },
        ),
        (
            "avances",
            {"_id": "v2", "peticion": "r1", "metadatos": duplicate_id_metadata},
        ),
        ("avances", {"_id": {"$oid": "v3"}, "peticion": "r2", **soft_delete_fields}),
        ("personaafectadas", {"_id": "p1", **soft_delete_fields}),
        ("solicitantes", {"_id": "s1", **soft_delete_fields}),
    ]
    change_records = [reading(seq, *update) for seq, update in enumerate(updates)]
    return write_source(
        tmp_path_factory.mktemp("source"), **source, relecturas=change_records
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, name):
    predicate, columns, expected = EXPECTED[name]
    result_df = all_queries()[name](spark, folder).filter(predicate)
    assert collect_sorted_tuples(result_df, *columns.split()) == in_order(expected)
