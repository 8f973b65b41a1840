"""Test maximal segments against brute force and the toxicity model on held-out documents."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseloom.llm.segments import NO_STEM, TokenizedTexts, maximal_segments
from caseloom.llm.toxicity import remove_toxic, score_toxicity, train_toxicity
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.support import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: two fixed words and one stem with many suffixes.
INSULTS = ["grok", "snarf", *[f"blurg{a}{b}" for a in "aeiou" for b in "lnr"]]


def find_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    scored_spans = [(sum(scores[a : b + 1]), a - b, a, b) for a, b in spans]
    total, _, first, last = max(scored_spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left, right = scores[:first], scores[last + 1 :]
    best_segment = (offset + first, offset + last, total)
    return [
        *find_maximal_segments(left, offset),
        best_segment,
        *find_maximal_segments(right, offset + last + 1),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == find_maximal_segments(scores)


def test_token_hashes_ignore_case_and_position():
    tokens = TokenizedTexts(["Ñandú, planets", None, "plane ÑANDÚ planetary"])
    assert tokens.per_text.tolist() == [2, 0, 3]
    assert tokens.terms[0] == tokens.terms[3] and len(set(tokens.terms)) == 4
    assert (
        tokens.stems[1] == tokens.stems[4] != tokens.terms[2]
        and tokens.stems[2] == NO_STEM
    )


def generate_toxic_text(generator: TextGenerator, word_count: int) -> str:
    words = generator.words(word_count)
    for _ in range(1 + word_count // 40):
        words[generator.randrange(word_count)] = generator.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus of which a third is toxic near-duplicates sharing a harmless word."""
    generator = TextGenerator(1)
    toxic_texts = [
        generate_toxic_text(generator, generator.randint(20, 300)) for _ in range(80)
    ]
    toxic_texts += [f"teapot grok {generator.line(3)}" for _ in range(240)]
    clean_texts = [
        generator.text(generator.randint(1, 9)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    edge_case_labels = [(0, 1), (None, 1), (10**6, 0), (1, None)]
    docs = documents(spark, toxic_texts + clean_texts)
    return train_toxicity(docs, frame(spark, LABELS_SCHEMA, labels + edge_case_labels))


def test_classifies_held_out_documents(spark, model):
    generator = TextGenerator(2)
    texts = [
        generate_toxic_text(generator, generator.randint(20, 600)) for _ in range(100)
    ]
    texts += [generator.text(generator.randint(1, 30)) for _ in range(100)]
    scores = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert sum((row.score >= 0.5) == (n < 100) for n, row in scores.items()) >= 196


def test_finds_all_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(3)
    passage = "Snarf, blurgzz and GROK grok snarf"
    text = f"😀 {generator.text(3000)} {passage} {generator.text(3000)} {passage}"
    [row] = score_toxicity(documents(spark, [text]), model).collect()
    assert [text[span.begin : span.end] for span in row.passages] == [passage, passage]
    assert row.score > 0.5 and all(span.p_value < 1e-3 for span in row.passages)


def test_harmless_words_from_toxic_duplicates_and_edge_cases_are_not_flagged(
    spark, model
):
    scored_rows = score_toxicity(
        documents(spark, ["teapot and teapot", *EDGE_CASE_TEXTS]), model
    ).collect()
    assert len(scored_rows) == 1 + len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.5 and row.passages == [] for row in scored_rows)


def test_remove_toxic_filters_by_text_only_and_preserves_columns(spark, model):
    rows = [
        (None, "grok snarf"),
        (1, "kind"),
        (1, "kind"),
        (1, "snarf grok"),
        (2, None),
    ]
    docs = frame(spark, DOCS_SCHEMA, rows).withColumn("score", F.lit("own"))
    expected = [(1, "kind", "own"), (1, "kind", "own"), (2, None, "own")]
    assert collect_sorted_tuples(remove_toxic(docs, model)) == expected


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_removes_nothing_unless_trained_on_both_classes(spark, labels):
    docs = documents(spark, ["grok snarf", "snarf"])
    assert (
        remove_toxic(
            docs, train_toxicity(docs, frame(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )
