"""Tests for the cleaning, reshaping and lookup operators."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from caseloom.model.entities import PROGRESS
from caseloom.model.schemas import LONG, TEXT, record
from caseloom.operators import clean
from caseloom.operators.lookup import look_up, update_from
from caseloom.operators.reshape import conform_columns, derive_columns, unnest
from tests.support import frame, collect_sorted_tuples


def test_normalize_ids_converts_to_strings_at_any_depth(spark):
    oid_type = "struct<`$oid`:string>"
    schema = f"_id {oid_type}, raw binary, inner struct<ids:array<{oid_type}>, n:int>"
    rows = [
        ({"$oid": "a"}, b"\x0a\xff", {"ids": [{"$oid": "b"}, None], "n": 1}),
        (None,) * 3,
    ]
    actual = clean.normalize_ids(frame(spark, schema, rows)).collect()
    assert actual == [("a", "0aff", (["b", None], 1)), (None, None, None)]


def test_parses_audit_timestamps_in_detected_or_explicit_columns(spark):
    columns = ["createdAt", "deletedAt", "mongo_updated_at", "fecha"]
    df = frame(
        spark,
        record(**dict.fromkeys(columns, TEXT)),
        [("20240301", "1/3/2024", "x", "y")],
    )
    march_1 = datetime(2024, 3, 1)
    assert collect_sorted_tuples(clean.parse_audit_timestamps(df)) == [
        (march_1, None, "x", "y")
    ]
    explicit_df = clean.parse_audit_timestamps(
        df, ["deletedAt", "fecha"], formats=["d/M/yyyy"]
    )
    assert collect_sorted_tuples(explicit_df) == [("20240301", march_1, "x", None)]


def test_converts_native_dates_and_timestamps_to_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_overlap_ts = datetime(2024, 11, 3, 6, 30)
    row = (dst_overlap_ts.replace(tzinfo=timezone.utc), date(2024, 3, 1), 5)
    parsed_df = clean.parse_timestamps(
        frame(spark, "a timestamp, b date, c int", [row]), "abc"
    )
    assert collect_sorted_tuples(parsed_df) == [
        (dst_overlap_ts, datetime(2024, 3, 1), None)
    ]


def test_nullifies_only_exact_top_level_sentinel_values(spark):
    rows = [
        ("NaN", "NaT", float("nan"), ["NaN"]),
        ("b", "nan", 1.5, None),
        ("c", "", None, []),
    ]
    schema = "_id string, `a.b` string, x double, l array<string>"
    cleaned_df = clean.nullify_missing_values(frame(spark, schema, rows))
    assert collect_sorted_tuples(cleaned_df) == [
        ("NaN", None, None, ["NaN"]),
        *rows[1:],
    ]


def test_lower_case_columns_rejects_name_collisions(spark):
    assert clean.lower_case_columns(spark.range(1).toDF("fechaIngreso")).columns == [
        "fechaingreso"
    ]
    with pytest.raises(ValueError, match="edad"):
        clean.lower_case_columns(spark.range(1).select("id", "id").toDF("edad", "Edad"))


def test_conform_columns_reorders_fills_and_drops_case_sensitively(spark):
    df = frame(
        spark, "extra int, n string, Nombre string", [(1, "7", "x"), (2, "z", "y")]
    )
    conformed_df = conform_columns(df, record(nombre=TEXT, n=LONG))
    assert conformed_df.dtypes == [("nombre", "string"), ("n", "bigint")]
    assert collect_sorted_tuples(conformed_df) == [(None, None), (None, 7)]


def test_derive_columns_evaluates_against_the_original_row(spark):
    df = frame(spark, "lugar struct<nombre:string, tipo:string>", [(("Azul", "L1"),)])
    derived_df = derive_columns(
        df, {"lugar": "lugar.nombre", "tipo": F.lower("lugar.tipo")}
    )
    assert collect_sorted_tuples(derived_df) == [("Azul", "l1")]
    assert derive_columns(df, None) is df


def test_flatten_unwraps_ids_parses_dates_and_keeps_extra_fields(spark):
    schema = (
        "_id struct<`$oid`:string>, peticion string, usuario string, estado string, fecha string,"
        " descripcion string, metadatos array<string>, migratedAt string"
    )
    row = (
        {"$oid": "v"},
        "r",
        None,
        "NaN",
        "2024-03-01T10:00Z",
        " x ",
        None,
        "20240302",
    )
    flattened_df = PROGRESS.flatten(frame(spark, schema, [row]))
    assert collect_sorted_tuples(flattened_df, *PROGRESS.columns, "migratedat") == [
        (
            "v",
            None,
            datetime(2024, 3, 1, 10),
            None,
            "r",
            " x ",
            "0",
            datetime(2024, 3, 2),
        )
    ]


def test_unnest_pads_empty_arrays_only_when_enabled(spark):
    df = frame(spark, "k int, l array<string>", [(1, ["a", None]), (2, []), (3, None)])
    exploded_rows = [(1, 1, "a"), (1, 2, None)]
    assert collect_sorted_tuples(unnest(df, "l", ["k"])) == exploded_rows
    padded_df = unnest(df, "l", ["k"], pad_empty=True)
    assert collect_sorted_tuples(padded_df) == [
        *exploded_rows,
        (2, None, None),
        (3, None, None),
    ]


@pytest.mark.usefixtures("any_size")
def test_lookups_overwrite_matches_even_with_null_and_keep_or_clear_unmatched(spark):
    rows = [
        (1, "named", "old"),
        (2, "nameless", "old"),
        (3, "gone", "old"),
        (4, None, "old"),
    ]
    facts_df = frame(spark, "n int, key string, label string", rows)
    lookup_rows = [("named", "new"), ("nameless", None), (None, "x")]
    lookup_df = frame(spark, "_id string, nombre string", lookup_rows)
    mapping = {"label": "nombre"}
    updated = collect_sorted_tuples(
        update_from(facts_df, "key", lookup_df, mapping), "n", "label"
    )
    assert updated == [(1, "new"), (2, None), (3, "old"), (4, "old")]
    looked_up = collect_sorted_tuples(
        look_up(facts_df, "key", lookup_df, mapping), "n", "label"
    )
    assert looked_up == [(1, "new"), (2, None), (3, None), (4, None)]
