"""Test the q-gram search against a brute-force alignment of every window with every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseloom.llm import qgram_search
from caseloom.llm.decontamination import (
    find_benchmark_passages,
    flag_contaminated,
    remove_contaminated,
)
from caseloom.llm.qgram_search import GramIndex, Tolerance
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.support import frame, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def normal(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def min_edit_distance(pattern: str, text: str) -> int:
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        partial_costs = np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        costs = (
            np.minimum.accumulate(np.append(costs[0] + 1, partial_costs) - offsets)
            + offsets
        )
    return int(costs.min())


def brute_force(texts: list, items: list, tolerance: Tolerance) -> dict:
    matches = {}
    for item_index, item in enumerate(map(normal, items)):
        width = min(len(item), tolerance.window)
        starts = {*range(0, len(item) - width, tolerance.stride), len(item) - width}
        for text_index, text in enumerate(map(normal, texts)):
            distances = [
                min_edit_distance(item[start : start + width], text) for start in starts
            ]
            within_tolerance = [
                distance for distance in distances if distance <= tolerance.edits(width)
            ]
            if within_tolerance and len(item) >= tolerance.min_chars:
                matches[text_index, item_index] = (
                    min(within_tolerance),
                    len(within_tolerance) / len(starts),
                )
    return matches


def with_typos(text: str, count: int, rng: random.Random) -> str:
    """Deliberately corrupt `text` with `count` random character edits, as synthetic test data."""
    for _ in range(count):
        position, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = (
            text[:position]
            + rng.choice("abk") * n_inserted
            + text[position + n_deleted :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [40, 500_000])
@pytest.mark.parametrize("tolerance", [Tolerance(), Tolerance(30, 7, 0.2, 8, 3)])
def test_qgram_search_matches_brute_force(monkeypatch, tolerance, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    generator = TextGenerator(3)
    items = [generator.line(count) for count in (1, 5, 7, 12, 18, 30)] + [
        "ab " * 40,
        None,
        "",
    ]
    texts = [*EDGE_CASE_TEXTS, "ab " * 38, items[5][:60], items[5][60:]]
    for item in items[1:6] * 7:
        passage = with_typos(item, generator.randint(0, len(item) // 5), generator)
        texts.append(
            generator.line(generator.randint(0, 9))
            + passage
            + generator.line(generator.randint(0, 9))
        )
    matches = GramIndex(items, tolerance).search(texts)
    actual = dict(
        zip(
            zip(matches["text"], matches["item"]),
            zip(matches["edits"], matches["coverage"]),
        )
    )
    assert actual == brute_force(texts, items, tolerance)
    assert any(edits > 4 for edits, _ in actual.values())


def test_excerpt_with_max_edits_matches_at_any_offset():
    item = "".join(random.Random(6).choices("abcdefghijklmnop", k=160))
    # Synthetic excerpts, deliberately corrupted by replacing every tenth character.
    texts = [
        "".join(
            "z" if n % 10 == 5 else char for n, char in enumerate(item[start:][:100])
        )
        for start in range(61)
    ]
    matches = GramIndex([item], Tolerance()).search(texts)
    assert dict(zip(matches["text"], matches["edits"])) == dict.fromkeys(range(61), 10)


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_finds_passages_and_offsets_for_any_block_size(spark, block_chars):
    generator = TextGenerator(4)
    items = [generator.line(35) for _ in range(4)]
    long_prefix = generator.text(lines=3000)
    texts = [
        f"{generator.text()} {items[0]} {generator.text()}",
        f"😀 {items[1].upper().replace(' ', '!! ')}",
        f"{long_prefix} {with_typos(items[2], 8, generator)}",
        f"{generator.text()} {items[3][:40]} {generator.text()}",
        *EDGE_CASE_TEXTS,
    ]
    benchmark = frame(spark, BENCHMARK_SCHEMA, [*enumerate(items), (8, None), (9, "")])
    matches = find_benchmark_passages(
        documents(spark, texts), benchmark, block_chars=block_chars
    )
    matches = collect_by_id(matches)
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        0: 0,
        1: 1,
        2: 2,
    }
    matched_text = texts[0][matches[0].begin : matches[0].end]
    assert items[0][:-1] in matched_text and len(matched_text) < len(items[0]) + 60
    assert (matches[1].edits, matches[1].coverage) == (0, 1.0)
    assert matches[2].begin > len(long_prefix) - 30


@pytest.mark.usefixtures("any_corpus_size")
def test_flag_and_remove_handle_nulls_duplicates_and_column_collisions(spark):
    item = TextGenerator(5).line(30)
    rows = [(1, item), (1, item), (2, "clean"), (3, None), (None, "clean")]
    docs = frame(spark, DOCS_SCHEMA, rows).withColumn("item_id", F.lit("own"))
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(None, item), (4, item), (4, item)])
    flags = collect_sorted_tuples(
        flag_contaminated(docs, benchmark), "doc_id", "contaminated", "n_items"
    )
    assert flags == [
        (None, False, 0),
        (1, True, 1),
        (1, True, 1),
        (2, False, 0),
        (3, False, 0),
    ]
    clean_rows = collect_sorted_tuples(
        remove_contaminated(docs, benchmark), "doc_id", "item_id"
    )
    assert clean_rows == [(None, "own"), (2, "own"), (3, "own")]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        Tolerance(error_rate=0.2, q=8)
