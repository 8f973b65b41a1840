"""Tests for merging into a relational table, using an embedded Derby database."""

from __future__ import annotations

from datetime import datetime

import pytest

from caseloom.plans.publish import load_into_database, create_in_memory_database
from tests.support import frame, reading, collect_sorted_tuples

ROW_SCHEMA = "_id string, Texto string"


def test_database_load_is_idempotent(spark, make_source):
    source = make_source(
        peticions=[{"_id": "r", "urgencia": "Baja", "updatedAt": datetime(2025, 1, 1)}],
        relecturas=[
            reading(
                1,
                "peticions",
                {"_id": "r", "urgencia": "Alta", "updatedAt": "2024-01-01"},
            ),
            reading(
                2,
                "peticions",
                {"_id": "r", "urgencia": "Media", "updatedAt": "20240101"},
            ),
        ],
    )
    url = create_in_memory_database(spark).url
    first = collect_sorted_tuples(
        load_into_database(spark, source.folder, url), "_id", "urgencia"
    )
    second = collect_sorted_tuples(
        load_into_database(spark, source.folder, url), "_id", "urgencia"
    )
    assert first == second == [("r", "Alta")]
