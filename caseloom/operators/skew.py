"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
excludes the most common case here: joining rows to their own aggregate. These helpers measure the
data and choose a broadcast, salted or regular join. The strategy never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.session import shuffle_tasks
from caseloom.sources.files import input_bytes
from caseloom.sources.scratch import materialize

# Inputs up to this many bytes are cheap for a single task, so skew detection is skipped.
SMALL_INPUT_SETTING = "spark.caseloom.skew.smallInputBytes"
_SMALL_INPUT_BYTES = 8 * 1024 * 1024
# Minimum target number of rows per split of a hot key.
MIN_SPLIT_ROWS_SETTING = "spark.caseloom.skew.minPieceRows"
_MIN_SPLIT_ROWS = 20_000

_MIN_BUCKETS, _MAX_BUCKETS = 1024, 65_536
# Streaming keys cannot be counted in advance, so every key gets this many splits.
_STREAM_SPLITS = 16
_SALT = "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def input_within_limit(df: DataFrame, max_bytes: float) -> bool:
    """Return whether the total input size of `df` is known and at most `max_bytes`."""
    size = input_bytes(df)
    return size is not None and size <= max_bytes


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough to ignore skew."""
    max_bytes = df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES))
    return input_within_limit(df, int(max_bytes))


def reusable(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for reuse if its input is large; otherwise return it unchanged.

    Skew detection needs a separate pass, which should not recompute upstream joins.
    """
    return df if is_small(df) else materialize(df, label)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    This also bounds the size of `df` itself, provided none of its joins fan out.
    """
    return input_within_limit(df, broadcast_limit(df.sparkSession))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the threshold; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df) else df


def splits_per_key(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return an expression for the number of splits each key needs, or None if there is no skew.

    Rows are counted per hash bucket rather than per key. The counts are partially aggregated before
    the shuffle, and the number of buckets is independent of the data. Keys that share a bucket with
    a hot key are also treated as hot, which adds slight overhead but does not affect results. If
    `weight_col` is given, rows are weighted by that column.
    """
    conf = df.sparkSession.conf
    num_tasks = shuffle_tasks(df.sparkSession)
    num_buckets = min(max(8 * num_tasks, _MIN_BUCKETS), _MAX_BUCKETS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_size = (
        F.coalesce(F.sum(weight_col), F.lit(0)) if weight_col else F.count("*")
    )
    counts = dict(df.groupBy(bucket).agg(bucket_size).collect())

    rows_per_task = sum(counts.values()) / min(num_tasks, num_buckets // 8)
    rows_per_split = max(
        rows_per_task / 2, int(conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS)))
    )
    splits_by_bucket = {
        b: math.ceil(n / rows_per_split)
        for b, n in counts.items()
        if n > 2 * rows_per_split
    }
    if not splits_by_bucket:
        return None
    splits_map = F.map_from_arrays(
        F.lit(list(splits_by_bucket)), F.lit(list(splits_by_bucket.values()))
    )
    return F.coalesce(F.try_element_at(splits_map, bucket.cast("int")), F.lit(1))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    partners: str | None = None,
) -> DataFrame:
    """Equi-join `left_df`, whose keys may be skewed, to `right_df`, which has few rows per key.

    A small `right_df` is broadcast. Otherwise each hot key is salted across several tasks and its
    matching right rows are replicated for every salt value. The salt is a hash of `spread_by`
    (default: all columns), which should distinguish the rows. A random salt is unsafe because a
    retried task must send its rows to the same partitions.

    If the join fans out, set `partners` to a `right_df` column holding each row's number of matches
    in `left_df`. Skew is then measured by output rows rather than input rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the copied side"
        )
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(right_df)
    if left_df.isStreaming:
        num_splits = None if can_broadcast else F.lit(_STREAM_SPLITS)
    elif partners:
        num_splits = splits_per_key(right_df, keys, partners)
    else:
        num_splits = (
            None
            if can_broadcast or is_small(left_df)
            else splits_per_key(left_df, keys)
        )
    if num_splits is None:
        return left_df.join(
            F.broadcast(right_df) if can_broadcast else right_df, keys, how
        )
    salted_df = left_df.withColumn(
        _SALT, F.pmod(F.hash(*(spread_by or left_df.columns)), num_splits)
    )
    if can_broadcast:
        # An explicit partition count stops Spark from coalescing these small partitions.
        salted_df = salted_df.repartition(
            shuffle_tasks(left_df.sparkSession), *keys, _SALT
        )
        return salted_df.join(F.broadcast(right_df), keys, how).drop(_SALT)
    replicated_df = right_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)
