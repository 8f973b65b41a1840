"""Near-duplicate detection with SimHash (Charikar, 2002), bucketed by Golay-code fuzzy keys.

Only distinct fingerprints are compared, so exact duplicates add no comparison cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.corpus import exclude_doc_ids
from caseloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from caseloom.operators.components import label_components
from caseloom.operators.skew import salted_join
from caseloom.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` (at most 2) share an edge. `component_id`
    is the smallest `doc_id` in the connected component. Buckets larger than `max_bucket_size` are
    subdivided, which affects performance but not the result.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are
    preserved. A row with a null `doc_id` is assigned to its component but cannot supply its id.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_size < 1:
        raise ValueError(
            f"Use shingles of a word or more and a distance of 0 to {MAX_DISTANCE}"
        )
    bits = simhash_fingerprint(F.col("text"), shingle_size).alias("bits")
    hashed = materialize(docs.select("doc_id", bits), "fingerprints")
    distinct = materialize(
        hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct"
    )

    edges = _find_verified_edges(
        _build_candidate_buckets(distinct.select("bits"), max_bucket_size), max_distance
    )
    components = materialize(
        label_components(edges).toDF("bits", "label").join(distinct, "bits"), "linked"
    )
    min_doc_ids = components.groupBy("label").agg(F.min("first").alias("smallest"))
    component_ids = salted_join(components, min_doc_ids, "label").select(
        "bits", "smallest"
    )
    return salted_join(
        hashed, distinct.join(component_ids, "bits", "left"), "bits"
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.coalesce("smallest", "first").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id cannot be matched, so all
    are kept.
    """
    groups = near_duplicate_groups(docs, shingle_size, max_distance)
    n_canonical = F.count_if(F.col("doc_id") == F.col("component_id")).alias(
        "rows_in_front"
    )
    duplicates = (
        groups.groupBy("doc_id").agg(n_canonical).filter(F.col("rows_in_front") != 1)
    )
    duplicates = materialize(duplicates, "duplicates")
    unique_docs = exclude_doc_ids(docs, duplicates)
    repeated_ids = duplicates.filter(F.col("rows_in_front") > 1).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
    )


def simhash_fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_size` words is
    treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.as_py() or b"", shingle_size) for text in texts
        )
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch["bits"].to_numpy())), names=["key", "bits"]
        )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Build small sorted buckets (`members`) so fingerprints within Hamming distance 2 share one.

    Fingerprints in oversized buckets are re-keyed by their own value and its 64 single-bit flips,
    which limits each resulting bucket to 65 members.
    """
    keyed = fingerprints.mapInArrow(_with_fuzzy_keys, "key long, bits long")
    shared_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > 1), "shared-keys"
    )
    members = materialize(keyed.join(shared_keys, "key"), "buckets")
    is_oversized = F.col("count") > max_bucket_size

    masks = F.expr(
        "array_append(transform(sequence(0, 63), n -> shiftleft(1L, n)), 0L)"
    )
    neighbours = F.explode(
        F.transform(masks, lambda mask: mask.bitwiseXOR(F.col("bits")))
    )
    subdivided = (
        members.filter(is_oversized)
        .select("bits")
        .distinct()
        .withColumn("key", neighbours)
    )
    small_buckets, sub_buckets = (
        df.groupBy("key").agg(F.sort_array(F.collect_list("bits")).alias("members"))
        for df in (members.filter(~is_oversized), subdivided)
    )
    return (
        small_buckets.union(sub_buckets)
        .select("members")
        .filter(F.size("members") > 1)
        .distinct()
    )


def _find_verified_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between bucket members within `max_distance`.

    Pairs already connected through the bucket's first member are skipped.
    """

    def is_near(left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= max_distance

    def needs_edge(b: Column) -> Column:
        a, pivot = F.col("a"), F.col("members")[0]
        return (
            (b < a)
            & is_near(a, b)
            & ((b == pivot) | ~(is_near(a, pivot) & is_near(b, pivot)))
        )

    exploded = buckets.withColumn("a", F.explode("members"))
    return exploded.select("a", F.explode(F.filter("members", needs_edge)).alias("b"))
