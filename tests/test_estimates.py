"""Tests that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from caseloom.reports.parties import approx_people_served
from caseloom.reports.waiting import PERCENTILES, approx_waiting_quantiles
from tests.scenarios import MessyDataGenerator
from tests.support import get_data_folder, compute_expected_rows


@pytest.fixture(params=["sample", "untidy"])
def folder(request, make_source) -> str:
    if request.param == "sample":
        return get_data_folder("sf0.1")
    return make_source(**MessyDataGenerator(seed=3).collections()).folder


def test_approx_people_served_is_within_tolerance(spark, folder):
    exact = {
        row[:4]: row[4] for row in compute_expected_rows(folder, "people_served").counts
    }
    estimated = {
        row[:4]: row[4] for row in approx_people_served(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - n) <= max(0.03 * n, 1) for group, n in exact.items()
    )


def test_approx_waiting_quantiles_are_within_rank_error(spark, folder):
    ages_by_state = defaultdict(list)
    for _, state, age in compute_expected_rows(folder, "entry_ages").counts.elements():
        ages_by_state[state].append(age)
    estimates = approx_waiting_quantiles(spark, folder).collect()
    assert {row[:2] for row in estimates} == {
        (s, pct) for s in ages_by_state for pct in PERCENTILES
    }
    for state, percentile, entry_count, estimate in estimates:
        sorted_ages = sorted(ages_by_state[state])
        min_rank = max(math.floor((percentile / 100 - 0.005) * len(sorted_ages)), 1)
        max_rank = min(
            math.ceil((percentile / 100 + 0.005) * len(sorted_ages)), len(sorted_ages)
        )
        assert entry_count == len(sorted_ages)
        assert sorted_ages[min_rank - 1] <= estimate <= sorted_ages[max_rank - 1]
