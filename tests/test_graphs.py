"""Tests comparing hierarchies, components, overlaps and edit distances with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.operators import overlaps
from caseloom.operators.components import cluster_by_shared_tokens
from caseloom.operators.fuzzy import edit_distance_join
from caseloom.operators.hierarchy import order_parents_first, walk_hierarchy
from caseloom.operators.overlaps import count_recent_overlaps
from tests.support import frame, in_order, collect_sorted_tuples


def build_graph_with_cycles() -> dict[str, str | None]:
    """Build a 150-node chain, cycles of length 1, 2 and 37, a long tail and random branches."""
    rng = random.Random(7)
    nodes = [f"n{number:03d}" for number in rng.sample(range(500), 500)]
    parents = {node: nodes[i - 1] for i, node in enumerate(nodes[:260])}
    parents |= {nodes[0]: None, nodes[150]: nodes[150], nodes[151]: nodes[152]}
    parents |= {nodes[153]: nodes[189], nodes[259]: "unknown"}
    return parents | {
        node: rng.choice(nodes[:i]) for i, node in enumerate(nodes) if i >= 260
    }


def get_ancestor_path(parents: dict, node: str) -> list[str]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_order_parents_first_matches_sequential_traversal(spark):
    parents = build_graph_with_cycles()
    expected = {}
    position = 0
    for node in sorted(parents):
        path = get_ancestor_path(parents, node)[::-1]
        if parents[path[0]] in parents:
            expected[node] = (node, None, None, None)
            continue
        for depth, ancestor in enumerate(path):
            if ancestor not in expected:
                position += 1
                expected[ancestor] = (ancestor, path[0], depth, position)
    nodes_df = frame(spark, "_id string, parent string", list(parents.items()))
    assert collect_sorted_tuples(order_parents_first(nodes_df, "parent")) == in_order(
        expected.values()
    )


@pytest.mark.usefixtures("any_size")
def test_subtree_totals_count_each_node_once_even_in_cycles(spark):
    parents = build_graph_with_cycles()
    totals = defaultdict(int)
    rows = [(node, parent, int(node[1:])) for node, parent in parents.items()]
    for node, _, amount in rows:
        for ancestor in get_ancestor_path(parents, node):
            totals[ancestor] += amount
    nodes_df = frame(spark, "_id string, parent string, amount long", rows)
    assert (
        dict(
            collect_sorted_tuples(
                walk_hierarchy(nodes_df, "parent", ["amount"]), "_id", "amount"
            )
        )
        == totals
    )


def test_every_node_in_an_isolated_cycle_gets_the_cycle_total(spark):
    edges = [(n, (n + 1) % 21, 1) for n in range(21)]
    cycle_df = frame(spark, "_id int, parent int, amount long", edges)
    result_df = walk_hierarchy(cycle_df, "parent", ["amount"])
    assert set(collect_sorted_tuples(result_df, "depth", "amount")) == {(None, 21)}


@pytest.mark.usefixtures("any_size")
def test_connected_components_with_few_edges_per_task(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng = random.Random(11)
    nodes = [f"r{number:03d}" for number in rng.sample(range(700), 700)]
    tokens = [(nodes[n + step], f"chain{n}") for n in range(200) for step in (0, 1)]
    tokens += [(node, "hot") for node in nodes[210:450]] * 2
    tokens += [(rng.choice(nodes[440:]), f"t{rng.randrange(120)}") for _ in range(220)]

    components = {node: {node} for node in nodes}
    for node, token in tokens:
        merged = components[node] | components[next(n for n, t in tokens if t == token)]
        components |= dict.fromkeys(merged, merged)
    records_df = frame(spark, "_id string", [(node,) for node in nodes])
    tokens_df = frame(spark, "_id string, token string", tokens)
    clusters_df = cluster_by_shared_tokens(records_df, tokens_df, edges_in_memory=4)
    assert collect_sorted_tuples(clusters_df) == sorted(
        (n, min(group), len(group)) for n, group in components.items()
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("short_list", [0, 3, 8])
def test_records_sharing_multiple_keys_are_counted_once(spark, short_list):
    rng = random.Random(13)
    weights = [1 / rank for rank in range(1, 41)]
    records = {
        record_id: (
            rng.randrange(60),
            set(rng.choices(range(40), weights, k=rng.randint(1, 6))),
        )
        for record_id in range(300)
    }
    expected = []
    for record_id, (ts, keys) in records.items():
        earlier = [
            (t, n)
            for n, (t, other_keys) in records.items()
            if keys & other_keys and 0 < ts - t <= 10
        ]
        if earlier:
            expected.append((record_id, ts, len(earlier), max(earlier)))
    rows = [
        (record_id, ts, key)
        for record_id, (ts, keys) in records.items()
        for key in keys
    ]
    memberships_df = frame(spark, "_id int, at int, key int", rows)
    assert (
        collect_sorted_tuples(
            count_recent_overlaps(memberships_df, F.lit(10), short_list)
        )
        == expected
    )


def test_overlap_counting_scales_linearly_with_8_of_30_keys_per_record(
    spark, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        overlaps, "reusable", lambda df, _: row_counts.append(df.count()) or df
    )
    monkeypatch.setattr(
        overlaps, "_overlapping_lanes", lambda *_: pytest.fail("lists were paired")
    )
    for size in (200, 400):
        rows = [
            (n, n, key)
            for n in range(size)
            for key in random.Random(n).sample(range(30), 8)
        ]
        count_recent_overlaps(
            frame(spark, "_id int, at int, key int", rows), F.lit(365)
        )
    assert row_counts[1] == 2 * row_counts[0]


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


TEXTS = st.lists(st.text("añ😀", max_size=9), min_size=40, max_size=80, unique=True)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(left=TEXTS, right=TEXTS, limit=st.integers(0, 3))
def test_edit_distance_join_returns_all_matching_pairs(spark, left, right, limit):
    left_df = frame(spark, "a string", [(text,) for text in [None, *left, *left]])
    right_df = frame(spark, "b string", [(text,) for text in [None, *right]])
    expected = [
        (x, y, edits(x, y)) for x in left for y in right if edits(x, y) <= limit
    ]
    assert collect_sorted_tuples(
        edit_distance_join(left_df, "a", right_df, "b", limit)
    ) == sorted(expected)
