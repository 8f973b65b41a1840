"""Tests that models beat their baselines on held-out data, avoid leakage and handle edge cases.

All people and identity numbers are synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseloom.functions.text import paper_number
from caseloom.learning import (
    closing_time,
    intake_forecast,
    note_topics,
    person_matches,
    request_type,
)
from caseloom.operators.blocking import assign_blocks, pairs_within_blocks
from caseloom.sources.collections import Source
from tests.metrics import get_operator_metrics
from tests.scenarios import MessyDataGenerator, catalog
from tests.support import (
    assert_same_rows,
    get_data_folder,
    compute_expected_rows,
    frame,
    collect_rows,
    collect_sorted_tuples,
)

EARLY = datetime(2023, 1, 2)
LATE = datetime(2024, 12, 2)


@pytest.fixture
def sample(spark) -> Source:
    return Source(spark, get_data_folder("sf0.01"))


@pytest.mark.parametrize("data", ["sample", "untidy", "empty"])
@pytest.mark.parametrize(
    "query, stated",
    [
        (request_type.suggest_request_type, "typed_requests"),
        (closing_time.predict_days_to_close, "days_to_close"),
        (intake_forecast.forecast_weekly_intake, "held_out_weeks"),
    ],
)
def test_every_row_gets_a_prediction(spark, sample, make_source, query, stated, data):
    collections = MessyDataGenerator(seed=4).collections() if data == "untidy" else {}
    folder = sample.folder if data == "sample" else make_source(**collections).folder
    result = query(spark, folder)
    *base_columns, prediction_column = result.columns
    assert_same_rows(
        collect_rows(result.select(base_columns)), compute_expected_rows(folder, stated)
    )
    for (value,) in collect_sorted_tuples(result, prediction_column):
        assert isinstance(value, str) or 0 <= value < math.inf


def test_type_classifier_beats_baseline_on_held_out_requests(sample, warehouse):
    requests = sample.read("peticions")
    types = sample.read("tipopeticions")
    predictions = request_type.suggest_types(requests, types, warehouse)
    test_rows = predictions.filter("split = 'test'").collect()
    accuracy = fmean(row.actual_tipo == row.suggested_tipo for row in test_rows)
    [report] = warehouse.report(request_type.NAME).read().collect()
    assert report.model == pytest.approx(accuracy)
    assert accuracy > 0.7 > 0.2 > report.baseline


def test_suggestions_ignore_case_and_types_seen_only_in_held_out_rows(
    spark, make_source
):
    examples = [("traslado", "T0", EARLY), ("Médico", "T1", EARLY)] * 6
    examples += [("médico", "T2", LATE)] * 30 + [
        ("MÉDICO", None, None),
        (None, None, None),
    ]
    requests = [
        {
            "_id": f"{n:02d}",
            "caratula": title,
            "tipo": label,
            "fechaIngreso": intake_date,
        }
        for n, (title, label, intake_date) in enumerate(examples)
    ]

    def get_suggestions(documents: list[dict]) -> list:
        source = make_source(
            peticions=documents, catalogos=catalog("tipopeticions", "T", "abc")
        )
        return [
            row[-1]
            for row in collect_sorted_tuples(
                request_type.suggest_request_type(spark, source.folder)
            )
        ]

    assert get_suggestions(requests)[12:] == ["T1"] * 31 + ["T0"]
    assert get_suggestions(requests[:1] + requests[-1:]) == ["T0", "T0"]
    assert set(get_suggestions(requests[12:])) == {None}


def test_rare_type_is_predicted_despite_class_imbalance(spark, make_source):
    def make_surname(n: int) -> str:
        return str(n).translate(str.maketrans("0123456789", "bcdfglmnrs"))

    examples = [
        (f"{make_surname(n)} pide {('traslado', 'visita')[n % 2]}", n % 2)
        for n in range(40_000)
    ]
    examples += [("pide habeas corpus", 2)] * 60
    requests = [
        {"_id": str(n), "caratula": title, "tipo": f"T{label}", "fechaIngreso": EARLY}
        for n, (title, label) in enumerate(examples)
    ]
    source = make_source(
        peticions=requests, catalogos=catalog("tipopeticions", "T", "abc")
    )
    predictions = request_type.suggest_request_type(spark, source.folder)
    assert predictions.filter("actual_tipo = suggested_tipo").count() == len(examples)


@pytest.mark.usefixtures("any_size")
def test_vote_aggregation_avoids_one_row_per_title_and_type(spark):
    rng = random.Random(1)
    words = list("abcdefgh")
    labels = [f"T{n:03d}" for n in range(150)]
    votes = {
        (w, label): rng.randrange(8) / 8
        for w in words
        for label in rng.sample(labels, 120)
    }
    titles = [(f"{n:03d}", rng.sample(words, 3)) for n in range(200)]

    def get_expected_label(title: list[str]) -> str:
        return max(
            labels,
            key=lambda label: (sum(votes.get((w, label), 0) for w in title), label),
        )

    model = frame(
        spark, "word string, tipo string, vote double", [(*k, votes[k]) for k in votes]
    )
    model = model.withColumn("vote", F.col("vote").cast("decimal(9,8)"))
    predictions = request_type._predict_types(
        frame(spark, "_id string, words array<string>", titles), model
    )
    assert collect_sorted_tuples(predictions) == [
        (request_id, get_expected_label(title)) for request_id, title in titles
    ]
    assert max(
        get_operator_metrics(predictions, "Aggregate", "numOutputRows")
    ) <= 3 * len(titles)


def test_closing_time_model_beats_mean_baseline_without_leakage(sample, warehouse):
    inputs = map(sample.read, ["peticions", "avances", "avanceestados"])
    cases = closing_time.with_days_to_close(*inputs)
    rows = closing_time.predict_days(cases, warehouse).orderBy("_id").collect()
    train_mean = fmean(
        math.log1p(row.actual_days) for row in rows if row.split == "train"
    )
    test_pairs = [
        (math.log1p(r.actual_days), r.predicted_days) for r in rows if r.split == "test"
    ]
    model_mae = fmean(abs(actual - math.log1p(days)) for actual, days in test_pairs)
    baseline_mae = fmean(abs(actual - train_mean) for actual, _ in test_pairs)
    [report] = warehouse.report(closing_time.NAME).read().collect()
    assert (report.model, report.baseline) == pytest.approx((model_mae, baseline_mae))
    assert model_mae < 0.85 * baseline_mae

    delay = F.when(F.col("fechaIngreso") >= "2024-07-01", 500).otherwise(0)
    perturbed_cases = cases.withColumn("actual_days", F.col("actual_days") + delay)
    refit_rows = (
        closing_time.predict_days(perturbed_cases, warehouse).orderBy("_id").collect()
    )
    assert [row[-1] for row in refit_rows] == pytest.approx(
        [row[-1] for row in rows], rel=1e-4
    )


def test_closing_time_model_trains_on_single_closed_request(spark, make_source):
    source = make_source(
        peticions=[
            {"_id": "r", "fechaIngreso": EARLY},
            {"_id": "s", "fechaIngreso": LATE},
        ],
        avances=[
            {
                "_id": "v",
                "peticion": "r",
                "estado": "E0",
                "fecha": EARLY + timedelta(days=9),
            }
        ],
        catalogos=catalog("avanceestados", "E", ["Finalizada"]),
    )
    predictions = closing_time.predict_days_to_close(spark, source.folder).collect()
    assert [row.predicted_days for row in predictions] == pytest.approx([9, 9])


def test_forecast_beats_naive_last_week_baseline(sample, warehouse):
    backtest = intake_forecast.backtest_forecast(
        sample.read("peticions"), sample.read("areas"), warehouse
    )
    rmse_values = [
        math.sqrt(fmean((row[column] - row.actual) ** 2 for row in backtest.collect()))
        for column in ("forecast", "baseline")
    ]
    [report] = warehouse.report(intake_forecast.NAME).read().collect()
    assert [report.model, report.baseline] == pytest.approx(rmse_values)
    assert rmse_values[0] < 0.9 * rmse_values[1]


def test_forecast_training_zero_fills_gaps_and_excludes_held_out_weeks(
    spark, make_source
):
    weeks = [*range(0, 100, 2)] * 4 + [*range(100, 109)] * 50
    requests = [
        {"_id": str(n), "area": "A", "fechaIngreso": EARLY + timedelta(weeks=week)}
        for n, week in enumerate(weeks)
    ]
    source = make_source(peticions=requests, areas=[{"_id": "A"}])
    rows = intake_forecast.forecast_weekly_intake(spark, source.folder).collect()
    assert [row[2:] for row in rows] == [(50, 0, pytest.approx(2, abs=0.1))] * 8


def test_matching_recovers_masked_identity_numbers(sample, warehouse):
    people = sample.read("personaafectadas")
    number_by_id = dict(
        collect_sorted_tuples(
            people.select("_id", paper_number(F.col("identificacion"))).dropna()
        )
    )
    masked_ids = list(number_by_id)[::8]
    unmasked_numbers = {
        number
        for person_id, number in number_by_id.items()
        if person_id not in masked_ids
    }
    masked_column = F.when(~F.col("_id").isin(masked_ids), F.col("identificacion"))
    matches = person_matches.propose_matches(
        people.withColumn("identificacion", masked_column), warehouse
    )

    proposals = matches.collect()
    assert all(
        row._id in masked_ids or row._id not in number_by_id for row in proposals
    )
    assert all(
        row._id != row.candidate_id and 0.5 < row.probability <= 1 for row in proposals
    )
    verifiable = [
        row for row in proposals if row._id in masked_ids and row.candidate_number
    ]
    recovered_ids = {
        row._id for row in verifiable if row.candidate_number == number_by_id[row._id]
    }
    assert len(recovered_ids) > 0.9 * len(verifiable)
    assert len(recovered_ids) > 0.85 * sum(
        number_by_id[person_id] in unmasked_numbers for person_id in masked_ids
    )
    [recall] = warehouse.report(f"{person_matches.NAME}_recall").read().collect()
    assert 1 >= recall.model > max(0.8, recall.baseline)


def test_matches_exact_duplicate_among_many_same_name_records(spark, make_source):
    def make_person(street_number: int, id_number: int | None) -> dict:
        return {
            "nombre": "Ana",
            "apellido": "Paz",
            "domicilio": {"localidad": "Azul", "direccion": f"{street_number} " * 4},
            "infoDemografica": {"edad": "30", "nacionalidad": "ab"[street_number < 20]},
            "tipoIdentificacionId": "I",
            "identificacion": id_number and str(id_number),
        }

    people = [make_person(n, n + 1) for n in range(100)] + [make_person(99, None)]
    people += people[:20]
    documents = [
        {"_id": f"{n:03d}", "createdAt": EARLY, **p} for n, p in enumerate(people)
    ]
    source = make_source(personaafectadas=documents)
    matches = person_matches.probable_person_matches(spark, source.folder)
    assert collect_sorted_tuples(matches, "_id", "candidate_id") == [("100", "099")]


@pytest.mark.usefixtures("any_size")
def test_matches_duplicate_with_nulls_and_typos_among_same_name_records(
    spark, make_source
):
    def make_person(
        street_number: int, id_number: int | None, typo: str = "", **demographics: str
    ) -> dict:
        return {
            "nombre": "Ana",
            "apellido": "Paz",
            "domicilio": {
                "localidad": "Azul" + typo,
                "direccion": f"{street_number}-" * 6 + typo,
            },
            "infoDemografica": demographics,
            "tipoIdentificacionId": "I",
            "identificacion": id_number and str(id_number),
        }

    # Synthetic people; each duplicate record has two typos and lacks gender and nationality.
    people = [
        make_person(n, n, generoId="F", nacionalidad="a") for n in range(100, 200)
    ]
    people += [make_person(n, n, "x") for n in range(100, 120)] + [
        make_person(199, None, "x")
    ]
    documents = [
        {"_id": f"{n:03d}", "createdAt": EARLY, **p} for n, p in enumerate(people)
    ]
    source = make_source(personaafectadas=documents)
    matches = person_matches.probable_person_matches(spark, source.folder)
    assert collect_sorted_tuples(matches, "_id", "candidate_id") == [("120", "099")]


@pytest.mark.usefixtures("as_if_large")
def test_many_duplicates_of_one_person_get_one_match_each(spark, make_source):
    def make_person(name: str, surname: str, id_number: int | None) -> dict:
        id_fields = {
            "tipoIdentificacionId": "I",
            "identificacion": id_number and str(id_number),
        }
        return {"nombre": name, "apellido": surname, **id_fields}

    people = [make_person("Ana", "Paz" + "abcdefghij"[n], n + 1) for n in range(10)] * 2
    people += (
        [make_person("Leo", "Sur", None)] * 300
        + [make_person("NN", "NN", None)] * 5
        + [{}]
    )
    documents = [
        {"_id": f"{n:03d}", "createdAt": EARLY, **p} for n, p in enumerate(people)
    ]
    source = make_source(personaafectadas=documents)
    matches = person_matches.probable_person_matches(spark, source.folder)
    assert collect_sorted_tuples(matches, "_id", "candidate_id") == [
        (f"{n:03d}", "020") for n in range(21, 320)
    ]


@pytest.mark.usefixtures("any_size")
def test_blocking_deduplicates_pairs_and_keeps_smallest_block_size(spark):
    rng = random.Random(2)
    blocking_keys = [("a",), ("a", "b"), ("b", "c"), ("c", "d")]
    values = [None, 1, 1, 2, 3]
    records = [
        {"_id": n, **{column: rng.choice(values) for column in "abcd"}}
        for n in range(60)
    ]
    expected = {}
    for record in records:
        for key in blocking_keys:
            block = [
                r
                for r in records
                if all(r[column] and r[column] == record[column] for column in key)
            ]
            for pair in [
                (record["_id"], other["_id"]) for other in block if other is not record
            ]:
                expected[pair] = min(len(block), expected.get(pair, len(block)))
    members = assign_blocks(
        frame(spark, "_id int, a int, b int, c int, d int", records), blocking_keys
    )
    pairs = pairs_within_blocks(members, members, blocking_keys)
    actual = collect_sorted_tuples(pairs, "_id", "candidate_id", "block_size")
    assert actual == sorted((*pair, size) for pair, size in expected.items())


def test_large_block_pairs_are_counted_but_not_materialized(
    spark, make_source, warehouse
):
    def make_person(n: int) -> dict:
        id_fields = {"tipoIdentificacionId": "I", "identificacion": str(n + 1)}
        created_at = (EARLY, LATE)[n % 2]
        return {
            "_id": str(n),
            "nombre": "Ana",
            "apellido": "Paz",
            "createdAt": created_at,
            **id_fields,
        }

    people = make_source(personaafectadas=[*map(make_person, range(300))]).read(
        "personaafectadas"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    person_matches.propose_matches(people, warehouse)
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 10 * 300
    assert (
        warehouse.report(person_matches.NAME).read().first().held_out_rows == 150 * 299
    )


def test_topic_model_recovers_known_topics_and_counts_every_note(spark, make_source):
    topic_terms = {
        "A": ["turno", "médico", "hospital", "receta"],
        "B": ["traslado", "cupo", "móvil", "destino"],
        "C": ["visita", "familia", "horario", "ingreso"],
    }
    notes = [
        (area, "Se pide " + " y ".join(word for word in terms if word != omitted_term))
        for area, terms in topic_terms.items()
        for omitted_term in [None, *terms]
    ]
    notes += [
        ("A", "de " * 20_000 + "hospital receta turno"),
        ("A", "¿?"),
        ("A", " "),
        ("A", None),
    ]
    source = make_source(
        peticions=[{"_id": area, "area": area} for area in topic_terms],
        avances=[
            {"_id": str(n), "peticion": area, "fecha": EARLY, "descripcion": text}
            for n, (area, text) in enumerate(notes * 2)
        ],
    )
    result = note_topics.progress_note_topics(spark, source.folder, topics=3)
    assert collect_sorted_tuples(result, "area_id", "notes") == [
        ("A", 2),
        ("A", 12),
        ("B", 10),
        ("C", 10),
    ]
    terms = dict(
        collect_sorted_tuples(result.dropna(subset="topic"), "area_id", "terms")
    )
    assert all(topic_terms[area][0] in terms[area] for area in topic_terms)
    assert note_topics.progress_note_topics(spark, make_source().folder).count() == 0


def test_assigns_topic_to_every_note_with_large_vocabulary(spark, warehouse):
    def make_terms(start: int, count: int) -> str:
        numbers = " ".join(f"x{n}" for n in range(start, start + count))
        return numbers.translate(str.maketrans("0123456789", "bcdfglmnrs"))

    common = [
        f"{make_terms(700 * n, 700)} {suffix}"
        for n in range(100)
        for suffix in ("aa", "bb", "cc")
    ]
    rare = [f"{make_terms(70_000, 3)} {suffix}" for suffix in ("dd", "ee")]
    notes = frame(spark, "note int, descripcion string", list(enumerate(common + rare)))
    assert note_topics.assign_topics(notes, warehouse, topics=3).dropna().count() == 302
