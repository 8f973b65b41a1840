"""Source mixing to target weights by systematic sampling, using only built-in functions.

Each document in a source has an expected copy count of `target / source size`. The cumulative sum
of these counts is shifted by one random offset, and a document is emitted once for each integer
in its interval (Madow, "On the theory of systematic sampling, II", 1949). Documents are sorted by
size, so a source deviates from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.corpus import materialize_for_join, unique_column_name
from caseloom.llm.expressions import WORD, index_range, text_or_empty
from caseloom.operators.sequences import number_rows
from caseloom.operators.skew import salted_join
from caseloom.session import shuffle_tasks
from caseloom.sources.scratch import materialize

# Sums of expected copies are exact in this type, so rounding never adds a copy.
_COPIES_TYPE = "decimal(20,14)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, null last."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("is_null")
    ).distinct()
    numbered = number_rows(sources, ["is_null", "source"], "place")
    weight = F.lit([float(w) for w in cycle])[(F.col("place") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A `share` of the total word count is allocated to sources by their `weight` in `weights`. Each
    target is capped at `max_epochs` times the source size, with the excess redistributed by weight.
    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, `taken` (words
    sampled), `copies` and `source`. The result depends on `seed` but not on partitioning.

    Null is treated as its own source. A source with no words or no positive weight has target 0.
    Rows with a duplicate or null `doc_id` are planned as separate documents.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("The share and the number of epochs cannot be negative")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _source_join_key(), word_count.alias("size")),
        "sizes",
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_epochs), "targets"
    )
    rows = salted_join(_with_source_row_number(doc_sizes, seed), targets, "key")

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = F.least(expected_copies, F.lit(float(max_epochs))).cast(
        _COPIES_TYPE
    )
    offset = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2**30)) / 2**30).cast(
        _COPIES_TYPE
    )
    interval_start = F.col("number").cast("decimal(14,0)") * expected_copies + offset
    copies = (F.floor(interval_start + expected_copies) - F.floor(interval_start)).cast(
        "int"
    )
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `plan`, adding a zero-based `copy` index column.

    If `copy` already exists, the new column name gets an underscore. Rows sharing a `doc_id` each
    use the rounded mean of their planned copy counts. Null ids are treated as a single id.
    """
    plan_id_col = unique_column_name(docs, "_id")
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = plan.groupBy(F.col("doc_id").alias(plan_id_col)).agg(
        F.round(F.avg("copies")).cast("int").alias(copies_col)
    )
    sampled = materialize_for_join(copy_counts.filter(F.col(copies_col) > 0), "mix")
    rows = docs.join(sampled, F.col("doc_id").eqNullSafe(F.col(plan_id_col)))
    copy_index = F.explode(index_range(F.col(copies_col)))
    return rows.withColumn(unique_column_name(docs, "copy"), copy_index).drop(
        plan_id_col, copies_col
    )


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_sizes.join(source_weights, "key", "left"), "sources")
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum(
                F.col("source_size") * float(share)
                - F.when(is_capped, cap).otherwise(0)
            ),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    return sources.select(
        "key", "source_size", F.least(cap, weight * words_per_weight).alias("target")
    )


def _with_source_row_number(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based row `number` within each source, ordered by size and then by seeded hash.

    To avoid windowing over a whole source, rows of equal size are bucketed by the leading bits of
    their hash. Only counts are accumulated: over the buckets of a size and the sizes of a source.
    """
    bucket_bits = shuffle_tasks(doc_sizes.sparkSession).bit_length()
    rows = doc_sizes.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    rows = rows.withColumn("cell", F.shiftright("lot", 64 - bucket_bits))

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    bucket_cols = ["key", "size", "cell"]
    size_groups = rows.groupBy("key", "size").count()
    size_groups = size_groups.select(
        "key", "size", count_preceding_rows("size", "key").alias("smaller")
    )
    buckets = (
        rows.groupBy(bucket_cols)
        .count()
        .withColumn("equal", count_preceding_rows("cell", "key", "size"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_cols).orderBy("lot", "doc_id"))
        - 1
    )
    with_offsets = rows.join(buckets.join(size_groups, ["key", "size"]), bucket_cols)
    return with_offsets.withColumn(
        "number", F.col("smaller") + F.col("equal") + index_in_bucket
    )
