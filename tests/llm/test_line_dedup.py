"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from caseloom.llm import line_dedup
from caseloom.llm.expressions import WORD
from caseloom.llm.line_dedup import remove_duplicate_lines
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.metrics import get_operator_metrics
from tests.support import frame, in_order, get_executed_plan, collect_sorted_tuples


def brute_force(texts: list[str | None], threshold: Fraction) -> list[str | None]:
    seen, cleaned = [], []
    for text in texts:
        unique_lines = []
        for line in (text or "").split("\n"):
            words = set(re.findall(WORD, line.lower()))
            if not any(
                len(words & seen_words) >= threshold * len(words | seen_words)
                for seen_words in seen
            ):
                unique_lines.append(line)
            seen += [words] if words else []
        cleaned.append(None if text is None else "\n".join(unique_lines))
    return cleaned


def cleaned_texts(
    spark, texts: list[str | None], threshold: float = 0.8
) -> list[str | None]:
    result = collect_by_id(remove_duplicate_lines(documents(spark, texts), threshold))
    return [result[n].text for n in range(len(texts))]


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    generator = TextGenerator(seed)
    base_lines = [
        generator.line(length)
        for length in (1, 2, 4, 5, 5, 9, 10, 10, 20, 45, 120, 400)
    ]
    lines = [
        generator.edited(base, generator.randint(0, 1 + len(base) // 25))
        for base in base_lines * 25
    ]
    lines += [generator.line(8) for _ in range(40)] + ["", "  ", base_lines[5].upper()]
    generator.shuffle(lines)
    return [
        "\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS


@pytest.mark.usefixtures("any_corpus_size")
def test_matches_brute_force(spark):
    texts = generate_near_duplicate_texts(seed=1)
    assert cleaned_texts(spark, texts) == brute_force(texts, Fraction(4, 5)) != texts


@pytest.mark.parametrize("threshold", ["1/2", "1"])
def test_matches_brute_force_at_other_thresholds(spark, threshold):
    texts = generate_near_duplicate_texts(seed=2)
    exact_threshold = Fraction(threshold)
    assert cleaned_texts(spark, texts, float(exact_threshold)) == brute_force(
        texts, exact_threshold
    )


@pytest.mark.parametrize(("level", "threshold"), [(0, "4/5"), (5, "4/5"), (5, "3/5")])
def test_common_word_pairing_has_no_false_negatives(
    spark, monkeypatch, level, threshold
):
    monkeypatch.setattr(line_dedup, "_COMMON_LEVEL", level)
    rng, exact_threshold, lines = TextGenerator(3), Fraction(threshold), []
    for _ in range(600):
        words = rng.sample(range(rng.choice([150, 600])), rng.randint(1, 25))
        n_differing = int(len(words) * (1 - exact_threshold)) + rng.randint(0, 1)
        offset = rng.randint(0, n_differing)
        lines += [words[offset:], words[: len(words) - n_differing + offset]]
    texts = [" ".join(map(str, words)) for words in lines]
    assert cleaned_texts(spark, texts, float(exact_threshold)) == brute_force(
        texts, exact_threshold
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d", "a b c d e", "a b c d e f\nnew", "a b c"]
    assert cleaned_texts(spark, texts) == ["a b c d", "", "new", "a b c"]


def test_very_long_lines_and_texts_are_not_truncated(spark):
    long_line = " ".join(f"w{n}" for n in range(30_000))
    many_lines = "\n".join(f"line{n}" for n in range(30_000))
    texts = [long_line, long_line + " more", many_lines + "\nline0\nlast"]
    assert cleaned_texts(spark, texts) == [long_line, "", many_lines + "\nlast"]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._verified

    def count_and_verify(candidates, lines, jaccard):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, lines, jaccard)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    base = " ".join(f"w{n}" for n in range(30))
    texts = [f"{base} own{n}" for n in range(1000)]
    assert cleaned_texts(spark, texts) == [texts[0]] + [""] * 999
    assert sum(candidate_counts) < 20 * len(texts)


def test_short_and_long_lines_match_each_other(spark):
    texts = []
    for size in range(line_dedup._LONG_LINE - 2, line_dedup._LONG_LINE + 20):
        for n_missing in (size // 5, size // 5 + 1):
            words = [f"w{size}-{n_missing}-{n}" for n in range(size)]
            texts += sorted(
                [" ".join(words), " ".join(words[n_missing:])], reverse=size % 2 == 0
            )
    assert cleaned_texts(spark, texts) == brute_force(texts, Fraction(4, 5)) != texts


def test_short_posting_lists_skip_intermediate_candidate_round(spark, monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._verified

    def count_and_verify(candidates, lines, jaccard):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, lines, jaccard)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    base = " ".join(f"w{n}" for n in range(20))
    # The fillers make the single-letter words common, so the other three lines share the same keys.
    fillers = [f"a b c d e f g h x{n} y{n} z{n}" for n in range(3)]
    texts = [*fillers, f"{base} a b c d", f"{base} e f g h", base]
    assert cleaned_texts(spark, texts) == [*texts[:-1], ""]
    assert [count > 0 for count in candidate_counts] == [True, False, True]


def test_line_lookup_extracts_only_requested_lines(spark):
    texts = frame(
        spark, DOCS_SCHEMA, [(1, "a\nb\nc"), (1, "d"), (1, None), (2, "e\n" * 100)]
    )
    result = line_dedup._lookup_line_texts(
        frame(spark, "doc_id long, line_no int", [(1, 2)]), texts
    )
    assert [tuple(row) for row in result.collect()] == [(1, 2, "c")]
    assert sum(get_operator_metrics(result, "Generate", "numOutputRows")) <= 3


def test_postings_columns_are_non_nullable(spark):
    distinct_lines = line_dedup._distinct_lines(documents(spark, ["a b", "b c"]))
    postings = line_dedup._build_postings(distinct_lines, Fraction(4, 5))
    assert not any(field.nullable for field in postings.schema)


def test_word_level_table_is_not_copied_into_every_row(spark):
    distinct_lines = line_dedup._distinct_lines(documents(spark, ["a b", "b c"]))
    plan = get_executed_plan(line_dedup._build_postings(distinct_lines, Fraction(4, 5)))
    assert "Subquery" in plan and " AS levels#" not in plan


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [(None, "a b"), (1, "a b\nc"), (1, "a b\nc"), (2, "c\nd")]
    extra_columns = {
        name: F.lit(7)
        for name in ("_kept", "_removed", "line_no", "line", "size", "a.b")
    }
    docs = frame(spark, DOCS_SCHEMA, rows).withColumns(extra_columns)
    result = remove_duplicate_lines(docs, report_as="gone")
    assert result.columns == [*docs.columns, "gone"]
    expected = [(None, "a b", []), (1, "a b\nc", []), (1, "a b\nc", []), (2, "d", [0])]
    assert collect_sorted_tuples(result, "doc_id", "text", "gone") == in_order(expected)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        remove_duplicate_lines(documents(spark, []), 0)
