"""Tests that each query with a reference SQL statement returns exactly the same rows and types."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from caseloom.catalog import all_queries
from caseloom.statements import has_statement
from tests.scenarios import MessyDataGenerator
from tests.support import (
    assert_same_rows,
    get_data_folder,
    compute_expected_rows,
    get_executed_plan,
    collect_rows,
    write_source,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def untidy_folder(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("untidy"), **MessyDataGenerator(seed=1).collections()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data_with_scalable_plans(
    spark, written_plans, name
):
    folder = get_data_folder("sf0.01")
    expected = compute_expected_rows(folder, name)
    result_df = QUERIES[name](spark, folder)
    plans = "\n".join([*written_plans, get_executed_plan(result_df)])
    assert expected.counts
    assert_same_rows(collect_rows(result_df), expected)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plans)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_skewed_data_in_non_utc_time_zone(
    spark, configure, untidy_folder, name
):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    expected = compute_expected_rows(untidy_folder, name)
    assert expected.counts
    assert_same_rows(collect_rows(QUERIES[name](spark, untidy_folder)), expected)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == QUERIES.keys()
