"""Prefilter a large table against a key list to avoid a full shuffle or a large broadcast.

Broadcasts go through the Spark driver, and a nightly run performs dozens of these joins, so only
short key lists are broadcast in full. For longer lists, a bounded-size Bloom filter is broadcast
instead. It rules out most rows before the shuffle, and an exact shuffle join resolves the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.skew import broadcast_limit, input_within_limit

# Fraction of the broadcast threshold that a short key list may use, and estimated bytes per key.
_SHORT_SHARE, _KEY_BYTES = 0.1, 32
# The Bloom filter is a table of 64-bit words; each key sets a few bits in a single word.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 19
_WORD, _BITS = "_sieve_word", "_sieve_bits"


@dataclass(frozen=True)
class PrefilterResult:
    """Candidate rows still to be joined to `keys` (`suspects`) and definite non-matches (`cleared`)."""

    suspects: DataFrame
    keys: DataFrame
    cleared: DataFrame | None = None


def prefilter_join(
    df: DataFrame, key: str, keys_df: DataFrame, right_key: str
) -> PrefilterResult:
    """Prepare a join of `df` and `keys_df` in which most rows are expected to have no match."""
    max_bytes = broadcast_limit(df.sparkSession) * _SHORT_SHARE
    if max_bytes < 0:
        return PrefilterResult(df, keys_df.distinct())
    if (
        input_within_limit(keys_df, max_bytes)
        or (num_keys := keys_df.count()) * _KEY_BYTES <= max_bytes
    ):
        return PrefilterResult(df, F.broadcast(keys_df))
    distinct_keys_df = keys_df.distinct().hint("merge")
    # Skip the Bloom filter if the key types differ, since equal values would hash differently.
    if df.schema[key].dataType != keys_df.schema[right_key].dataType:
        return PrefilterResult(df, distinct_keys_df)

    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index, mask = _place(right_key, num_words)
    bloom_filter_df = keys_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    word_index, mask = _place(key, num_words)
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col(_WORD), "left"
    )
    might_match = F.coalesce(_BITS, F.lit(0)).bitwiseAND(mask) == mask
    candidates_df, unmatched_df = (
        joined_df.filter(condition).drop(_WORD, _BITS)
        for condition in (might_match, ~might_match)
    )
    return PrefilterResult(candidates_df, distinct_keys_df, unmatched_df)


def _place(key: str, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash, mask = F.xxhash64(key), F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, mask
