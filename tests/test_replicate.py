"""Tests for replicating a user-defined collection. Malformed documents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, DoubleType

from caseloom.model.schemas import LONG, SCHEMAS, STAMP, TEXT, record
from caseloom.plans.replicate import CollectionSpec, replicate
from tests.support import frame, collect_sorted_tuples

DOCUMENT_SCHEMA = record(
    code=TEXT, count=LONG, weight=DoubleType(), changed=STAMP, tags=ArrayType(TEXT)
)


def test_version_column_guards_updates_across_batches(spark, warehouse):
    spec = CollectionSpec("parcels", DOCUMENT_SCHEMA, "code", version="changed")

    def load_batch(*documents: str) -> int:
        raw = frame(spark, SCHEMAS["parches"], list(enumerate(documents)))
        return replicate(raw, spec, warehouse)

    assert 2 == load_batch(
        '{"code":"a","count":1,"changed":"2025-01-01"}',
        '{"code":"NaN","count":1,"changed":"2025-01-01"}',
    )
    assert 2 == load_batch(
        '{"code":"a","count":"2","weight":0.5,"changed":"2025-01-02"}',
        '{"code":"NaN","count":2,"changed":"2025-01-01"}',
        '{"code":{"$oid":"a"}}',
        '{"code":',
    )
    table = warehouse.read("parcels")
    assert table.columns == ["_id", "count", "weight", "changed"]
    assert collect_sorted_tuples(table, "_id", "count", "weight") == [
        ("NaN", 1, None),
        ("a", None, 0.5),
    ]
    skipped = collect_sorted_tuples(
        warehouse.report("parcels_skipped").read(), "seq", "reason"
    )
    assert skipped == [(2, "keyless"), (3, "unreadable")]


@pytest.mark.parametrize(
    "changes",
    [{"collection": ""}, {"collection": "../x"}, {"key": "Code"}, {"version": "tags"}],
)
def test_invalid_collection_specs_are_rejected(changes):
    with pytest.raises(ValueError):
        CollectionSpec(
            **{
                "collection": "parcels",
                "fields": DOCUMENT_SCHEMA,
                "key": "code",
                **changes,
            }
        )
