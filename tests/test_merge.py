"""Tests that a batch upsert is equivalent to applying the rows sequentially."""

from __future__ import annotations

from itertools import product

import pytest

from caseloom.operators.merge import effective_changes, upsert
from tests.support import frame, in_order, collect_sorted_tuples

STORED_SCHEMA = "_id string, version int, value int, label string"
INCOMING_SCHEMA = "_id string, version int, value int, seq int"
ABSENT = "absent"


def generate_version_histories() -> tuple[list[tuple], list[tuple]]:
    """Generate one key per stored state and sequence of up to four versions, plus a hot-key case."""
    versions = [None, 1, 2, 3]
    histories = [
        history for length in range(5) for history in product(versions, repeat=length)
    ]
    histories.append(tuple(version for history in histories for version in history) * 3)
    stored, incoming = [], []
    for key, (stored_version, history) in enumerate(
        product([ABSENT, None, 1], histories)
    ):
        if stored_version != ABSENT:
            stored.append((str(key), stored_version, -1, "derived"))
        for version in history:
            incoming.append((str(key), version, len(incoming), len(incoming)))
    return stored, incoming


def upsert_sequentially(
    stored: list[tuple], incoming: list[tuple], guarded: bool
) -> list[tuple]:
    rows_by_key = {row[0]: row for row in stored}
    for key, version, value, _ in incoming:
        old = rows_by_key.get(key)
        if (
            old is None
            or not guarded
            or (None not in (old[1], version) and old[1] != version)
        ):
            rows_by_key[key] = (key, version, value, old and old[3])
    return in_order(rows_by_key.values())


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("version", ["version", None])
def test_upsert_matches_sequential_reference_and_is_idempotent(spark, version):
    stored, incoming = generate_version_histories()
    stored_df = frame(spark, STORED_SCHEMA, stored)
    incoming_df = frame(spark, INCOMING_SCHEMA, incoming[::-1])
    expected = upsert_sequentially(stored, incoming, guarded=bool(version))

    merged_df = upsert(stored_df, incoming_df, "_id", ["seq"], version)
    assert collect_sorted_tuples(merged_df) == expected
    replayed_df = upsert(
        frame(spark, STORED_SCHEMA, expected), incoming_df, "_id", ["seq"], version
    )
    assert collect_sorted_tuples(replayed_df) == expected

    changes_df = effective_changes(stored_df, incoming_df, "_id", ["seq"], version)
    assert collect_sorted_tuples(changes_df) == [
        row[:3] for row in expected if row[2] != -1
    ]


def test_upsert_without_stored_table_inserts_every_key(spark):
    _, incoming = generate_version_histories()
    merged_df = upsert(
        None, frame(spark, INCOMING_SCHEMA, incoming), "_id", ["seq"], "version"
    )
    assert collect_sorted_tuples(merged_df) == [
        row[:3] for row in upsert_sequentially([], incoming, guarded=True)
    ]


def test_insert_only_columns_keep_their_first_value(spark):
    stored_df = frame(
        spark, "_id string, owner string, detail string", [("a", "first", "old")]
    )
    rows = [("a", "second", None, 1), ("b", "first", "x", 2), ("b", "second", "y", 3)]
    incoming_df = frame(spark, "_id string, owner string, detail string, seq int", rows)
    merged_df = upsert(stored_df, incoming_df, "_id", ["seq"], insert_only=["owner"])
    assert collect_sorted_tuples(merged_df) == [
        ("a", "first", None),
        ("b", "first", "y"),
    ]


def test_upsert_adds_new_incoming_column_to_schema(spark):
    stored_df = frame(spark, "_id string", [("a",), ("b",)])
    incoming_df = frame(spark, "_id string, value int, seq int", [("b", 5, 1)])
    assert collect_sorted_tuples(upsert(stored_df, incoming_df, "_id", ["seq"])) == [
        ("a", None),
        ("b", 5),
    ]
