"""Test the byte network's chunking, gradients and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseloom.llm.byte_network import ByteNetwork, split_into_chunks
from caseloom.llm.quality_classifier import score_quality, train_quality_classifier
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
)
from tests.support import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and quality labels, deliberately corrupting every third text."""
    generator = TextGenerator(seed)
    texts = [generator.text(generator.randint(1, 8)) for _ in range(count)]
    labels = [int(n % 3 > 0) for n in range(count)]
    return [
        text if is_good else generator.junk(text)
        for text, is_good in zip(texts, labels)
    ], labels


@pytest.mark.parametrize("size", [0, 5, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_five_byte_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks, counts = split_into_chunks([b"before", text, None])
    text_chunks = [bytes(chunk[chunk < 256].astype(np.uint8)) for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and all(
        chunk in text for chunk in text_chunks
    )
    assert all(
        any(text[n : n + 5] in chunk for chunk in text_chunks) for n in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in ByteNetwork.untrained(rng).parameters]
    network = ByteNetwork(*[0.2 * rng.standard_normal(shape) for shape in shapes])
    texts = [rng.bytes(size) for size in (40, 300, 700)]
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probabilities = network.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(
        *split_into_chunks(texts), np.array([*map(len, texts)]), labels
    )
    for weights, gradient in zip(network.parameters, gradients):
        max_index = np.unravel_index(np.abs(gradient).argmax(), weights.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.02
        )
        weights[max_index] -= 1e-3


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    texts, labels = generate_labelled_texts(seed=1, count=600)
    label_rows = [
        *enumerate(labels + [0] * len(EDGE_CASE_TEXTS)),
        (None, 1),
        (0, None),
        (1, 1),
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    return train_quality_classifier(
        docs.union(docs), frame(spark, LABELS_SCHEMA, label_rows), steps=400
    )


def test_classifies_held_out_documents(spark, network):
    texts, labels = generate_labelled_texts(seed=2, count=300)
    scores = collect_by_id(score_quality(documents(spark, texts), network))
    assert (
        sum((scores[n].score >= 0.5) == label for n, label in enumerate(labels)) >= 291
    )


def test_end_of_long_text_affects_score(spark, network):
    clean_text = TextGenerator(3).text(lines=2000)
    texts = [clean_text, clean_text + clean_text.replace(" ", " | ") * 4]
    scores = collect_by_id(score_quality(documents(spark, texts), network))
    assert scores[0].score > 0.5 > scores[1].score


def test_scores_edge_case_rows(spark, network):
    rows = [(None, "no id"), (1, None), (1, None), (2, "")]
    scores = collect_sorted_tuples(
        score_quality(
            frame(spark, DOCS_SCHEMA, rows).withColumn("score", F.lit(9)), network
        )
    )
    assert len(scores) == 4 and all(0 <= score <= 1 for _, score in scores)
    assert scores[1][1] == pytest.approx(scores[3][1])


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    untrained_network = train_quality_classifier(docs, frame(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(score_quality(docs, untrained_network)) == [
        (0, 0.5),
        (1, 0.5),
    ]
