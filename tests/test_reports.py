"""Boundary tests for reports and audits, using small datasets with hand-computed results.

All people and identity numbers are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from caseloom.audits.data_entry import double_submitted_entries
from caseloom.audits.documents import coerce_audit_timestamps
from caseloom.linkage.identities import repeat_requests
from caseloom.linkage.places import match_places_to_units
from caseloom.operators.reshape import Attribute
from caseloom.plans.people import link_people_batch
from caseloom.reports.attributes import latest_request_attributes
from caseloom.reports.flow import area_handoffs
from caseloom.reports.intake import monthly_intake, place_intake_spikes
from caseloom.reports.waiting import daily_open_backlog, stalled_requests_as_of
from caseloom.reports.workload import user_work_sessions
from tests.scenarios import catalog, element
from tests.support import reading, collect_sorted_tuples

MONDAY = datetime(2024, 1, 1)
STATES = catalog("avanceestados", "E", ["En trámite", "Finalizada"])


def at(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def assign_ids(rows: list[dict], **defaults) -> list[dict]:
    return [{"_id": str(index), **defaults, **row} for index, row in enumerate(rows)]


def test_duplicate_sequence_ends_only_after_gap_over_five_minutes(spark, make_source):
    times = [{"fecha": at(seconds=seconds)} for seconds in (0, 300, 600, 900.000001)]
    entries = assign_ids([*times, {"fecha": MONDAY, "descripcion": ""}], peticion="r")
    duplicates_df = double_submitted_entries(spark, make_source(avances=entries).folder)
    assert collect_sorted_tuples(duplicates_df) == [
        ("1", "r", "0", 1),
        ("2", "r", "0", 2),
    ]


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark, make_source):
    times = [at(minutes=-15), at(minutes=15), at(minutes=45, microseconds=1)]
    entries = assign_ids([{"fecha": time} for time in times], usuario="u")
    sessions_df = user_work_sessions(spark, make_source(avances=entries).folder)
    assert collect_sorted_tuples(sessions_df) == [
        ("u", *times[:2], 2, 0),
        ("u", times[2], times[2], 1, 0),
    ]


def test_backlog_closes_and_reopens_requests_by_latest_daily_entry(spark, make_source):
    status_events = [(1, "E1"), (2, "E1"), (2.5, None), (4, "E1"), (900, "E0")]
    source = make_source(
        peticions=assign_ids(
            [{"fechaIngreso": MONDAY}, {"fechaIngreso": at(days=5), "area": "A"}]
        ),
        avances=assign_ids(
            [{"fecha": at(days=d), "estado": s} for d, s in status_events], peticion="0"
        ),
        catalogos=STATES,
    )
    backlog = collect_sorted_tuples(daily_open_backlog(spark, source.folder))
    assert [row[3] for row in backlog if row[0] is None] == [1, 0, 1, 1, 0, 0]
    assert backlog[-1] == ("A", date(2024, 1, 6), 1, 1)


def test_stalled_requests_are_evaluated_as_of_given_timestamp(spark, make_source):
    source = make_source(
        peticions=assign_ids([{"fechaIngreso": MONDAY}, {"fechaIngreso": at(days=1)}]),
        avances=[{"_id": "v", "peticion": "0", "fecha": at(days=90), "estado": "E1"}],
        catalogos=STATES,
    )

    def get_stalled_requests(**offset: float) -> list[tuple]:
        return collect_sorted_tuples(
            stalled_requests_as_of(spark, source.folder, at(**offset)),
            "_id",
            "idle_days",
        )

    assert get_stalled_requests(days=90) == [("0", 90)]
    assert get_stalled_requests(days=91) == [("1", 90)]


def test_only_immediate_return_handoff_counts_as_bounce(spark, make_source):
    entries = [
        {"usuario": user, "fecha": at(hours=n)} for n, user in enumerate("ab?babca")
    ]
    users = [{"_id": user, "area": user.upper()} for user in "abc"]
    source = make_source(avances=assign_ids(entries, peticion="r"), usuarios=users)
    assert collect_sorted_tuples(area_handoffs(spark, source.folder)) == [
        ("A", "B", 2, 1, 1),
        ("B", "A", 1, 1, 1),
        ("B", "C", 1, 1, 0),
        ("C", "A", 1, 1, 0),
    ]


def test_missing_months_are_filled_before_year_over_year_comparison(spark, make_source):
    days = (
        [datetime(2023, 2, 28)] * 2
        + [datetime(2024, 1, 31)]
        + [datetime(2024, 2, 1)] * 3
    )
    source = make_source(peticions=assign_ids([{"fechaIngreso": day} for day in days]))
    months = [
        row[3:] for row in collect_sorted_tuples(monthly_intake(spark, source.folder))
    ]
    assert months == [(2, 2, None), *[(0, 2, None)] * 10, (1, 1, None), (3, 4, 0.5)]


def test_spike_requires_eight_weeks_of_history_and_both_thresholds(spark, make_source):
    requests = [
        {"fechaIngreso": at(weeks=week)} for week in [0] * 8 + [8] * 3 + [17] * 2
    ]
    folder = make_source(
        peticions=assign_ids(requests, lugar={"nombre": "Azul"})
    ).folder
    spikes = collect_sorted_tuples(
        place_intake_spikes(spark, folder), "requests", "baseline"
    )
    assert spikes == [(2, 0.0)]
    spikes = collect_sorted_tuples(
        place_intake_spikes(spark, folder, 3, factor=2.5), "requests", "baseline"
    )
    assert spikes == [(3, 1.0)]


def test_pivot_attributes_are_configurable(spark, make_source):
    entry_metadata = [
        element("e", "m0", "a", "2020-01-01"),
        element("f", "m0", "", "junk"),
    ]
    source = make_source(
        peticions=[{"_id": "r", "metadatos": [element("d", "m0", "z", "2030-01-01")]}],
        avances=[{"_id": "v", "peticion": "r", "metadatos": entry_metadata}],
        catalogos=catalog("tipometadatos", "m", ["Visita"]),
    )
    attributes = {
        "quien": Attribute("Visita", "detalle"),
        "cuando": Attribute("Visita", "fecha"),
    }
    pivoted_df = latest_request_attributes(spark, source.folder, attributes)
    assert collect_sorted_tuples(pivoted_df, *attributes, "elements") == [
        ("a", date(2020, 1, 1), 3)
    ]


def test_audit_timestamp_fields_are_configurable(spark, make_source):
    document = {"createdAt": "20240101", "fecha": "2024-01-01T03:00+03:00"}
    folder = make_source(relecturas=[reading(1, "avances", document)]).folder
    for field_names, expected in ((None, "createdAt"), (["fecha"], "fecha")):
        result_df = coerce_audit_timestamps(spark, folder, field_names)
        assert collect_sorted_tuples(result_df, "campo", "instante") == [
            (expected, MONDAY)
        ]


def test_request_with_only_unknown_people_counts_toward_batch_size(spark, make_source):
    person_id_lists = [["a", "b"], [""], ["gone"], [None, "a"], ["b"]]
    source = make_source(
        peticions=assign_ids([{"afectadas": ids} for ids in person_id_lists]),
        personaafectadas=[{"_id": "a"}, {"_id": "b"}],
    )
    assert collect_sorted_tuples(link_people_batch(spark, source.folder, 2)) == [
        ("a", "3"),
        ("b", None),
    ]


def test_repeat_request_counts_once_within_inclusive_one_year_window(
    spark, make_source
):
    people = [
        {"identificacion": id_number} for id_number in ("1.234", "DNI 01234", "77")
    ]
    requests = [
        {"fechaIngreso": MONDAY, "afectadas": ["0", "2"]},
        {"fechaIngreso": at(days=365), "afectadas": ["1", "2"]},
        {"fechaIngreso": at(days=365, microseconds=1), "afectadas": ["0"]},
    ]
    source = make_source(
        peticions=assign_ids(requests, tipo="T"),
        personaafectadas=assign_ids(people, tipoIdentificacionId="I"),
    )
    assert collect_sorted_tuples(repeat_requests(spark, source.folder)) == [
        ("1", "0", 365, 1),
        ("2", "1", 0, 1),
    ]


def test_facility_match_prefers_smallest_edit_distance_then_greatest_name(
    spark, make_source
):
    places = ["Unidad 1", " UNIDÁD  1", "Unidad 7", "Unidad 777"]
    source = make_source(
        peticions=assign_ids([{"lugar": {"nombre": name}} for name in places]),
        unidades=[{"nombre": "Unidad 1", "complejo": "Sur"}, {"nombre": "Unidad 2"}],
    )
    assert collect_sorted_tuples(
        match_places_to_units(spark, source.folder).drop("lugar")
    ) == [
        ("1", "Unidad 1", 0, "Sur"),
        ("2", "Unidad 2", 1, None),
        ("3", None, None, None),
    ]
