"""Blocking for record linkage: generate candidate pairs, salting large blocks across tasks.

A blocking key is a set of columns, and records with equal values in them form a block. Only records
are shuffled and materialized. Each pair is emitted by exactly one block, with the columns of both
records, so the task that generates a pair can also count or filter it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.skew import salted_join
from caseloom.sources.scratch import materialize

BlockingKeys = Sequence[Sequence[str]]


def candidate(name: str) -> Column:
    """Return a column of the candidate (second) record in a pair."""
    return F.col(_candidate_name(name))


def as_candidate(name: str) -> Column:
    """Alias a column to its name on the candidate side of a pair."""
    return F.col(name).alias(_candidate_name(name))


def assign_blocks(records: DataFrame, keys: BlockingKeys) -> DataFrame:
    """Materialize one row per record and block, skipping single-record blocks.

    A blocking key that is a strict superset of another adds no pairs, so its blocks are only
    counted.
    """
    hashes = [
        F.when(not_null(*key), F.xxhash64(F.lit(i), *key)) for i, key in enumerate(keys)
    ]
    blocks = F.posexplode(F.array(*hashes)).alias("_clue", "_block")
    exploded = records.select("_id", blocks).filter(not_null("_block"))
    sizes = (
        exploded.groupBy("_block")
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
    )
    sizes_by_key = [
        F.max(F.when(F.col("_clue") == i, F.col("_size"))) for i in range(len(keys))
    ]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    sizes_by_id = salted_join(exploded.hint("merge"), sizes, "_block").groupBy("_id")
    sizes_by_id = sizes_by_id.agg(
        F.array(*sizes_by_key).cast("array<int>").alias("_sizes")
    )
    members = records.join(sizes_by_id.hint("merge"), "_id").select("*", blocks)
    members = members.withColumn("_size", F.col("_sizes")[F.col("_clue")])
    needs_pairing = not_null("_size") & F.col("_clue").isin(_broadest_key_indices(keys))
    return materialize(members.filter(needs_pairing), "blocks")


def pairs_within_blocks(
    members: DataFrame, candidates: DataFrame, keys: BlockingKeys
) -> DataFrame:
    """Pair each of `members` once with every other record in `candidates` sharing a blocking key.

    Both inputs must come from the same `assign_blocks` call. Use `candidate` to access the second
    record's columns. `block_size` is the size of the smallest block containing both records.
    All pairs are generated, so runtime is quadratic in block size. Filter or aggregate the pairs
    before materializing or joining them.
    """
    columns = [
        c for c in members.columns if c not in ("_clue", "_block", "_size", "_sizes")
    ]
    right = candidates.select("_block", "_size", *map(as_candidate, columns))
    pairs = salted_join(
        members.drop("_size"), right, "_block", spread_by=["_id"], partners="_size"
    )
    key_matches = [
        reduce(and_, [F.col(name) == candidate(name) for name in key]) for key in keys
    ]
    first_match = F.coalesce(
        *[F.when(key_matches[i], i) for i in _broadest_key_indices(keys)]
    )
    sizes = [
        F.when(is_match, F.col("_sizes")[i]) for i, is_match in enumerate(key_matches)
    ]
    return pairs.filter(
        (F.col("_id") != candidate("_id")) & (F.col("_clue") == first_match)
    ).select(
        *columns,
        *map(candidate, columns),
        F.array_min(F.array(*sizes)).alias("block_size"),
    )


def _candidate_name(name: str) -> str:
    return f"candidate_{name.lstrip('_')}"


def _broadest_key_indices(keys: BlockingKeys) -> list[int]:
    """Return the indices of blocking keys that are not a strict superset of another key."""
    return [
        i
        for i, key in enumerate(keys)
        if not any(set(other) < set(key) for other in keys)
    ]
