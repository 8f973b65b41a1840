"""Connected components of records that share tokens, using randomised contraction.

In each iteration every node takes the label of the lowest-ranked node it is known to be connected
to, under a new random ranking, and nodes with the same label merge. The graph shrinks by a constant
factor per iteration for any topology (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), so even long chains need only a logarithmic number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.lookup import look_up, update_from
from caseloom.operators.skew import salted_join
from caseloom.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 500_000


def cluster_by_shared_tokens(
    records: DataFrame,
    tokens: DataFrame,
    valid_tokens: DataFrame | None = None,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Cluster the `_id`s of `records` that are transitively connected by shared tokens.

    `tokens` has rows of (`_id`, non-null `token`). If `valid_tokens` is given, only those are used.
    Returns `_id`, `cluster_id` (the cluster's smallest `_id`) and `cluster_size`. Records sharing a
    token are linked to one anchor record rather than pairwise, so n records produce n edges.
    """
    id_range = tokens.groupBy("token").agg(
        F.min("_id").alias("first"), F.max("_id").alias("last")
    )
    anchors = id_range.filter(F.col("first") != F.col("last")).select("token", "first")
    if valid_tokens is not None:
        anchors = anchors.join(valid_tokens, "token", "left_semi")
    edges = salted_join(tokens, anchors, "token").select(
        F.col("first").alias("a"), F.col("_id").alias("b")
    )
    labels = label_components(edges, edges_in_memory)

    clusters = labels.groupBy("label").agg(
        F.min("_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = salted_join(labels, clusters, "label")
    return (
        records.select("_id")
        .join(assignments, "_id", "left")
        .select(
            "_id",
            F.coalesce("cluster_id", "_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def label_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one (`_id`, `label`) row per node in edges (`a`, `b`). Connected nodes share a label.

    Each iteration uses one task per `edges_in_memory` edges, since larger partitions contract the
    graph further.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    propose_labels = _local_contraction(edges_in_memory)
    label_maps: list[DataFrame] = []
    while True:
        endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        edges = materialize(
            edges.filter(F.col("a") != F.col("b")).select(endpoints).distinct(), "edges"
        )
        num_partitions = math.ceil(edges.count() / edges_in_memory)
        if not num_partitions:
            break
        seed = F.lit(len(label_maps))
        ranked = edges.select(
            "a", "b", *[F.xxhash64(e, seed).alias(f"rank_{e}") for e in "ab"]
        )
        proposed_labels = ranked.coalesce(num_partitions).mapInArrow(
            propose_labels, f"_id {node_type}, label {node_type}"
        )
        min_rank_label = F.min_by("label", F.xxhash64("label", seed)).alias("label")
        label_maps.append(
            materialize(proposed_labels.groupBy("_id").agg(min_rank_label), "merges")
        )
        if num_partitions == 1:
            break
        for endpoint in "ab":
            edges = look_up(edges, endpoint, label_maps[-1], {endpoint: "label"})

    if not label_maps:
        return edges.toDF("_id", "label")
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = materialize(
            update_from(label_map, "label", labels, {"label": "label"}), "labels"
        )
    return labels


def _local_contraction(edges_in_memory: int) -> Callable:
    """Return a map-side function that labels connected components within bounded edge batches.

    The functions are nested so that they are serialized with the task and executors do not need
    this package installed.
    """

    def label_local_components(edges: pa.Table) -> Iterator[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), dtype=np.int64)
        rank[codes] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        by_rank = np.argsort(rank)
        a, b = np.split(np.argsort(by_rank)[codes], 2)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"_id": nodes.take(by_rank), "label": nodes.take(by_rank[root])}
        )

    def propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_in_memory:
                yield from label_local_components(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield from label_local_components(pa.Table.from_batches(buffer))

    return propose_labels
