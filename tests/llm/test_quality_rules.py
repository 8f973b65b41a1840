"""Test text metrics against a Python reference and the label model on votes of known accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseloom.llm.expressions import WORD
from caseloom.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_by_rules,
    compute_text_metrics,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.support import frame, collect_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    generator = TextGenerator(1)
    texts = ["".join(generator.choices("ab#😀  \n\t", k=size)) for size in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z q x y z",
        generator.text(4000),
        "same " * 50_000,
    ]
    expected = [
        (n, *compute_expected_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            compute_text_metrics(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(is_good: bool) -> tuple[int, ...]:
        votes = [
            GOOD if (rng.random() < accuracy) == is_good else BAD
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(30_000)), 5
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_junk_but_tolerates_single_rule_failure(spark):
    generator = TextGenerator(2)
    good_texts = [generator.text() for _ in range(200)]
    good_texts += [generator.text().replace(".", "") for _ in range(10)]
    junk_texts = [generator.junk(generator.text()) for _ in range(40)]
    verdicts = collect_by_id(
        score_by_rules(documents(spark, good_texts + junk_texts + junk_texts[:1] * 120))
    )
    assert all(row.is_good == (n < len(good_texts)) for n, row in verdicts.items())
    assert verdicts[200].objections == ["sentences"]


def test_accepts_all_documents_in_clean_corpus(spark):
    generator = TextGenerator(3)
    verdicts = score_by_rules(
        documents(spark, [generator.text(n % 9 + 2) for n in range(200)])
    )
    assert verdicts.filter("is_good").count() == 200


def test_classifies_edge_case_rows(spark):
    text = TextGenerator(4).text()
    docs = frame(
        spark, DOCS_SCHEMA, [(None, text), (1, text), (1, text), (2, None), (3, " ")]
    )
    verdicts = score_by_rules(docs.withColumns({"words": F.lit(1), "votes": F.lit(2)}))
    expected = [(None, True), (1, True), (1, True), (2, False), (3, False)]
    assert collect_sorted_tuples(verdicts, "doc_id", "is_good") == expected
