"""Document quality scoring with a byte-level convolutional network trained on labelled data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.buffers import runs
from caseloom.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_network,
)
from caseloom.llm.corpus import labelled_sample
from caseloom.llm.expressions import text_or_empty


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8000,
    chunks_per_example: int = 6,
    steps: int = 1000,
    seed: int = 0,
) -> ByteNetwork:
    """Train on up to `max_examples` documents with a 0/1 label in `labels`, joined on `doc_id`.

    Each document contributes up to `chunks_per_example` chunks spread across its text, so the
    defaults cap the training set at 25 MB. With no examples, the network scores every text 0.5.
    """

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunk_buffers = (
            split_into_chunks([text.as_py()], chunks_per_example)[0].tobytes()
            for text in texts
        )
        return pa.array(chunk_buffers, pa.binary())

    text_bytes = text_or_empty().cast("binary")
    example = F.struct(
        sample_chunks(text_bytes).alias("chunks"),
        F.length(text_bytes).alias("size"),
        "label",
    )
    examples = (
        labelled_sample(docs, labels, label, max_examples)
        .select("doc_id", example.alias("example"))
        .groupBy("doc_id")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = np.frombuffer(b"".join(examples["chunks"].to_pylist()), np.int16)
    chunk_counts = pc.binary_length(examples["chunks"]).to_numpy() // (
        chunks.itemsize * CHUNK_BYTES
    )
    sizes = examples["size"].to_numpy()
    targets = examples["label"].to_numpy()
    return fit_network(
        chunks.reshape(-1, CHUNK_BYTES), chunk_counts, sizes, targets, steps, seed
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1 given each row's full text.

    Rows are scored on their text alone, so null and duplicate ids have no effect. Null and empty
    texts are encoded as a single padding chunk and receive the network's prediction for it.
    """

    @F.arrow_udf("double")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in runs(texts):
            scores[batch] = network.probabilities(texts[batch].to_pylist())
        return pa.array(scores)

    return docs.select(
        "doc_id", predict_probabilities(F.col("text").cast("binary")).alias("score")
    )
