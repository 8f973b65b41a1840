"""Test source targets against a reference allocation, and check systematic sampling guarantees."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseloom.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from tests.llm.texts import TextGenerator
from tests.support import frame, collect_sorted_tuples

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())


@pytest.fixture(scope="module")
def corpus(spark):
    generator = TextGenerator(1)
    sources = (
        ["hot"] * 600 + ["Z"] * 40 + ["a"] * 3 + ["é"] * 60 + [None] * 90 + [""] * 30
    )
    sizes = [
        7 if n % 2 else int(generator.lognormvariate(3, 1)) for n in range(len(sources))
    ]
    rows = [
        (n, "w " * size, source) for n, (size, source) in enumerate(zip(sizes, sources))
    ]
    return frame(
        spark, SOURCED_DOCS_SCHEMA, [*rows, (-1, None, "wordless"), (-2, " ", "a")]
    )


@pytest.mark.usefixtures("any_corpus_size")
def test_each_source_is_within_one_document_of_its_target(corpus):
    plan = plan_mix(corpus, assign_cyclic_weights(corpus, [1, 2, 3])).collect()
    sizes = {row.source: row.source_size for row in plan}
    sorted_sources = ["", "Z", "a", "hot", "wordless", "é", None]
    targets = compute_expected_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )
    assert len(plan) == corpus.count() and targets["a"] == 3 * sizes["a"]
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / (sizes[source] or 1)
        assert sum(row.size for row in source_rows) == sizes[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.copies in (math.floor(rate), math.ceil(rate)) for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_plan_depends_on_seed_but_not_partitioning(corpus, configure):
    weights = assign_cyclic_weights(corpus, [1, 2, 3])
    baseline = collect_sorted_tuples(plan_mix(corpus, weights), "doc_id", "copies")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_tuples(
            plan_mix(corpus.repartition(5), weights), "doc_id", "copies"
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(plan_mix(corpus, weights, seed=1), "doc_id", "copies")
        != baseline
    )


@pytest.mark.usefixtures("any_corpus_size")
def test_documents_are_emitted_as_planned(corpus):
    docs = corpus.withColumns(
        {"size": F.lit("own"), "copy": F.lit("own"), "key": F.lit(1)}
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]))
    mixed = apply_mix(docs, plan)
    assert mixed.columns == [*docs.columns, "copy_"]
    expected = [
        (row.doc_id, copy) for row in plan.collect() for copy in range(row.copies)
    ]
    assert collect_sorted_tuples(mixed, "doc_id", "copy_") == sorted(expected)


def test_excludes_unweighted_sources_and_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c d", "x"), (2, "e " * 6, "y")]
    docs = frame(spark, SOURCED_DOCS_SCHEMA, rows)
    mixed = apply_mix(
        docs,
        plan_mix(docs, frame(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("absent", 5.0)])),
    )
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, None: 2}
