"""Test the licence scan against a brute-force comparison of every block with every notice."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from caseloom.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.support import frame, collect_sorted_tuples


def split(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lowercased)


def brute_force(text: str | None, threshold: float) -> tuple:
    words = split(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    notices = [(label, set(split(notice))) for label, notice in NOTICES]
    scored_blocks = {
        (
            start,
            label,
            len(notice_words.intersection(words[start : start + 64]))
            / len(notice_words),
        )
        for start in range(0, len(words), 32)
        for label, notice_words in notices
    }
    notice_matches = sorted(match for match in scored_blocks if match[2] >= threshold)
    starts = [start for start, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {label for _, label, _ in notice_matches})),
        max([float(bool(phrase_matches)), *[score for _, _, score in notice_matches]]),
        notice_matches,
    )


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_matches_brute_force(spark, threshold):
    generator = TextGenerator(1)
    texts = [
        f"{generator.text(2)} {generator.edited(notice, edits).replace(' ', generator.choice(' -'))} the end"
        for _, notice in NOTICES
        for edits in (0, 1, 2, 5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "CC BY cc-by, cc x by",
        "MİT license",
        "apache of license",
        "gnu general",
    ]
    texts += [generator.text(3000) + "\nApache\nLicense"]
    result = collect_by_id(scan_licenses(documents(spark, texts), threshold=threshold))
    for doc_id, text in enumerate(texts):
        assert tuple(result[doc_id])[1:] == brute_force(text, threshold), doc_id


def test_labels_line_wrapped_notice_without_license_name(spark):
    notice = dict(NOTICES)["bsd"].replace(", ", ",\n * ").replace("following", "next")
    [row] = scan_licenses(documents(spark, [notice])).collect()
    assert (row.base_labels, row.labels) == ("", "bsd") and 0.9 <= row.score < 1


def test_long_notices_match_at_any_offset_without_widening_short_notice_windows(spark):
    long_notices = [
        (f"of-{size}", " ".join(f"w{size}x{n}" for n in range(size)))
        for size in (40, 97)
    ]
    cases = [
        (label, "pad " * offset + notice)
        for label, notice in long_notices
        for offset in range(100)
    ]
    cases += [
        ("short", "all rights reserved"),
        ("", "all rights " + "pad " * 70 + "reserved"),
    ]
    docs = documents(spark, [text for _, text in cases])
    result = scan_licenses(docs, [*long_notices, ("short", "all rights reserved")])
    expected = [(n, label, float(bool(label))) for n, (label, _) in enumerate(cases)]
    assert (
        sorted(collect_sorted_tuples(result, "doc_id", "labels", "score")) == expected
    )


def test_rows_with_null_and_duplicate_ids_are_scanned_independently(spark):
    notice = "All rights reserved."
    docs = frame(
        spark, DOCS_SCHEMA, [(None, notice), (1, notice), (1, notice), (1, "none")]
    )
    result = scan_licenses(docs.withColumns({"words": F.lit(1), "labels": F.lit(2)}))
    label = "all-rights-reserved"
    assert collect_sorted_tuples(result, "doc_id", "labels") == [
        (None, label),
        (1, ""),
        (1, label),
        (1, label),
    ]
