"""Test secret candidate extraction and the forest's accuracy on held-out findings.

All credentials are synthetic test data: hard-coded dummies or output of a seeded generator.
"""

from __future__ import annotations

import string

import pytest
from pyspark.sql import functions as F

from caseloom.llm.secret_scan import (
    build_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_forest,
)
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tests.support import frame, collect_sorted_tuples

FILES_SCHEMA = "doc_id long, text string, file string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_labelled_files(seed: int, count: int) -> tuple[list[tuple], list[bool]]:
    """Generate file rows with one candidate each, and labels marking which are secrets."""
    generator = TextGenerator(seed)
    rows = []
    labels = []
    for doc_id in range(count):
        hex_token = "".join(generator.choices("0123456789abcdef", k=40))
        key = "".join(
            generator.choices(
                string.ascii_letters + string.digits, k=generator.randint(20, 40)
            )
        )
        snippet, path, is_secret = generator.choice(
            [
                (f'token = "{hex_token}"', "app/main.py", True),
                (f"password: {key}", "config/live.yml", True),
                (key, None, True),
                (f"commit {hex_token}", "app/main.py", False),
                (f"password: {key}", "tests/test_login.py", False),
                ("api_key=your_api_key_goes_here", "app/main.py", False),
                (
                    "".join(
                        map(str.capitalize, generator.choices(["bake", "kedilo"], k=5))
                    ),
                    None,
                    False,
                ),
            ]
        )
        rows.append(
            (doc_id, f"{generator.line(9)} {snippet} {generator.line(9)}", path)
        )
        labels.append(is_secret)
    return rows, labels


@pytest.fixture(scope="module")
def forest(spark):
    rows, labels = generate_labelled_files(seed=1, count=700)
    files_df = frame(spark, FILES_SCHEMA, rows)
    labels_df = frame(spark, "doc_id long, is_secret boolean", list(enumerate(labels)))
    findings_df = find_candidates(files_df, "file").join(labels_df, "doc_id")
    return train_secret_forest(findings_df, build_dictionary(files_df))


def test_candidate_offsets_and_context_match_source_text(spark):
    fake_secret = "Zx81" * 5
    text = f"😀 é pwd='s3cr!t-word' short=abc https://a.example/b {fake_secret}==\nend {fake_secret}"
    texts = [
        text,
        TextGenerator(1).text(3000) + f" {fake_secret}",
        "A1" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    candidates = (
        find_candidates(documents(spark, texts)).orderBy("doc_id", "start").collect()
    )
    expected = ["s3cr!t-word", f"{fake_secret}==", fake_secret, fake_secret, texts[2]]
    assert [row.value for row in candidates] == expected
    for row in candidates:
        doc_text = texts[row.doc_id]
        end = row.start + len(row.value)
        assert doc_text[row.start : end] == row.value
        assert doc_text[: row.start].endswith(row.before) and doc_text[end:].startswith(
            row.after
        )


def test_context_includes_neighbouring_candidates(spark):
    text = "😀 DATABASE_PASSWORD=s3cr!t-word " + ",".join(
        f"={n:08d}" for n in range(12)
    )
    candidates = find_candidates(documents(spark, [text])).collect()
    assert len(candidates) == 14
    for row in candidates:
        assert row.before == text[: row.start][-40:]
        assert row.after == text[row.start + len(row.value) :][:40]


def test_long_and_short_key_names_give_same_probability(spark, forest):
    fake_secret = "0f3a9c1e7b" * 4
    texts = [f'{name} = "{fake_secret}"' for name in ("token", "github_access_token")]
    findings = collect_by_id(
        scan_secrets(documents(spark, texts), forest).filter(
            F.col("value") == fake_secret
        )
    )
    assert findings[1].is_secret and findings[1].probability == findings[0].probability


def test_dictionary_contains_ngrams_of_repeated_words(spark):
    dictionary = build_dictionary(
        documents(spark, ["Planet planet, planet rare ab12cdef", None])
    )
    assert collect_sorted_tuples(dictionary) == [("anet",), ("lane",), ("plan",)]


def test_rejects_false_positives_in_held_out_files(spark, forest):
    rows, labels = generate_labelled_files(seed=2, count=300)
    findings = collect_by_id(
        scan_secrets(frame(spark, FILES_SCHEMA, rows), forest, "file")
    )
    assert sum(findings[n].is_secret == label for n, label in enumerate(labels)) >= 294


def test_scans_edge_case_rows(spark, forest):
    text = 'token = "' + "0f3a9c1e7b" * 4 + '"'
    rows = [
        (None, text, None),
        (1, text, "a"),
        (1, text, "a"),
        (2, None, None),
        (3, "", ""),
    ]
    files_df = frame(spark, FILES_SCHEMA, rows).withColumns(
        {"value": F.lit(1), "path": F.lit(2)}
    )
    findings_df = scan_secrets(files_df, forest, "file")
    assert collect_sorted_tuples(findings_df, "doc_id", "start", "is_secret") == [
        (None, 9, True),
        (1, 9, True),
    ]


@pytest.mark.parametrize(
    ("label", "stays"), [(None, True), (True, True), (False, False)]
)
def test_training_handles_unlabelled_or_single_class_findings(
    spark, forest, label, stays
):
    findings_df = frame(spark, FINDINGS_SCHEMA, [("a" * 20, None, None, None, label)])
    degenerate_forest = train_secret_forest(findings_df, forest.dictionary)
    assert collect_sorted_tuples(
        scan_secrets(documents(spark, ["b" * 20]), degenerate_forest), "is_secret"
    ) == [(stays,)]
