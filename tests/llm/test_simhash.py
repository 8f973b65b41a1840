"""Test SimHash grouping against brute force, and the Golay keys' Hamming distance guarantee."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from caseloom.llm import golay, simhash
from caseloom.llm.expressions import WORD
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import frame, collect_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def group_by_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    groups = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return groups


def test_every_word_has_one_or_six_nearby_codewords():
    indices = golay.nearby_codewords(
        np.random.default_rng(0).integers(2**23, size=5000)
    )
    assert {len(set(row)) for row in indices.tolist()} == {1, 6}
    assert 0 <= indices.min() and indices.max() < 4096


def test_fingerprints_within_two_bits_always_share_a_key():
    bit_flips = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    xor_masks = np.array(bit_flips, np.uint64).view(np.int64)
    for base_fingerprint in [
        0,
        -1,
        *np.random.default_rng(0).integers(-(2**63), 2**63, 60),
    ]:
        base_keys, _ = golay.fuzzy_keys(np.array([base_fingerprint]))
        keys, fingerprint_indices = golay.fuzzy_keys(base_fingerprint ^ xor_masks)
        assert len(set(fingerprint_indices[np.isin(keys, base_keys)])) == len(bit_flips)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    )
    assert len(keys) - len(np.unique(keys)) < 10


@pytest.mark.usefixtures("any_corpus_size")
@pytest.mark.parametrize(("max_distance", "crowded_above"), [(2, 32), (2, 1), (1, 3)])
def test_groups_match_brute_force(spark, max_distance, crowded_above):
    generator = TextGenerator(1)
    base_texts = [generator.text(lines) for lines in (3, 6, 12)]
    texts = [
        generator.edited(base, generator.randint(0, 3)) for base in base_texts * 60
    ]
    texts += (
        [generator.text() for _ in range(20)]
        + EDGE_CASE_TEXTS
        + [base_texts[0].upper()]
    )
    fingerprints = [fingerprint(text) for text in texts]
    groups = group_by_brute_force(fingerprints, max_distance)
    assert len(set(groups)) < len(set(fingerprints))

    result = simhash.near_duplicate_groups(
        documents(spark, texts), 3, max_distance, crowded_above
    )
    assert collect_sorted_tuples(result) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in range(len(texts))
    ]


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = " ".join(TextGenerator(2).words(70_000))
    [row] = simhash.near_duplicate_groups(documents(spark, [text])).collect()
    assert row.fingerprint == f"{fingerprint(text):016x}"


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c d"),
        (3, "A B  c d"),
        (3, "A B  c d"),
        (4, "other"),
        (7, None),
        (8, ""),
    ]
    docs = frame(spark, DOCS_SCHEMA, [*rows, (None, "no id")]).withColumn(
        "component_id", F.lit("own")
    )
    deduplicated_df = simhash.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (7,),
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicate_groups(documents(spark, []), max_distance=3)
