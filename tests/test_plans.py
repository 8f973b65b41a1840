"""Tests that physical plans avoid unnecessary reads, shuffles and parsing."""

from __future__ import annotations

import pytest

from caseloom.catalog import all_queries
from tests.support import get_data_folder, get_executed_plan


@pytest.fixture
def plans_of(spark, written_plans):
    """Return a function that gets the plans of a query's intermediate writes and final result."""

    def get_plans(query_name: str) -> str:
        result = all_queries()[query_name](spark, get_data_folder("sf0.001"))
        return "\n".join([*written_plans, get_executed_plan(result)])

    return get_plans


def scans(plans: str, collection: str) -> list[str]:
    return [line for line in plans.splitlines() if f"/{collection}.parquet" in line]


def test_staging_full_extract_does_not_shuffle(plans_of):
    assert "Exchange" not in plans_of("extract_requests")


def test_filter_and_projection_are_pushed_down_to_scan(plans_of):
    [scan] = scans(plans_of("extract_filtered_collection"), "peticions")
    assert "GreaterThanOrEqual(updatedAt" in scan
    assert "lugar:struct<nombre:string>" in scan and "caratula" not in scan


def test_benefits_mart_prunes_columns_and_scans_inputs_once(plans_of):
    plans = plans_of("benefits_mart")
    [progress_scan], [requests_scan] = scans(plans, "avances"), scans(
        plans, "peticions"
    )
    element_schema = "struct<tipo:string,detalle:string,fecha:string>"
    assert progress_scan.endswith(
        f"ReadSchema: struct<peticion:string,metadatos:array<{element_schema}>>"
    )
    assert requests_scan.endswith("ReadSchema: struct<_id:string,area:string>")


def test_raw_documents_are_parsed_once_per_scan(plans_of):
    assert plans_of("coerce_audit_timestamps").count("parseJson") == 1
