"""Count the recent records that share a key with each record, without enumerating pairs.

With one key per record, this is a running count per key over time. With multiple keys, a record
that shares two of them would be double-counted, which is corrected in one of two ways.

Pairs of records with short key lists use inclusion-exclusion: each subset of a list has its own
running count. The cost per record is fixed, regardless of key skew.

A long list has too many subsets. Instead, keys are ranked by descending frequency, and a pair
involving a long list is counted only under its highest-ranked shared key. Within each key, records
with the same higher-ranked keys form a group (the `lane` column). A record takes the key's full
running count, minus the counts of groups that are close in time and share a higher-ranked key with
it. The cost of finding those groups scales with the number of long lists times the number of
distinct lists that share two keys with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.lookup import semi_join
from caseloom.operators.sequences import SkewAwareWindow
from caseloom.operators.skew import reusable, salted_join
from caseloom.sources.scratch import materialize

SHORT_LIST_THRESHOLD = 8


def count_recent_overlaps(
    memberships_df: DataFrame,
    lookback: Column,
    short_list_threshold: int = SHORT_LIST_THRESHOLD,
) -> DataFrame:
    """Count the earlier records within `lookback` that share a key with each record.

    Expects distinct rows of (`_id`, numeric `at`, `key`). Returns `_id`, `at`, `sharers` (the exact
    count, at least 1) and `latest`, a struct of the most recent match's `at` and `_id`. Records with
    the same `at` do not count each other. `short_list_threshold` affects only performance.
    """
    key_lists_df = _shared_keys(memberships_df).withColumn(
        "is_long", F.size("keys") > short_list_threshold
    )
    contributions = [_subset_contributions(key_lists_df.filter(~F.col("is_long")))]
    if not key_lists_df.filter("is_long").isEmpty():
        contributions += _long_list_contributions(key_lists_df, lookback)

    at = F.col("at")
    sign = F.col("sign")
    is_record = F.col("is_record")
    events = [
        (at, sign, F.lit(0)),
        (at - lookback, -sign, F.lit(0)),
        (at, F.lit(0), is_record),
    ]
    event_cols = ("time", "sign", "is_record")
    exploded_events = F.inline(
        F.array(*[F.struct(*map(Column.alias, event, event_cols)) for event in events])
    )
    timeline_df = reduce(DataFrame.union, contributions).select(
        "_id", "at", "lane", exploded_events
    )
    timeline_df = reusable(
        timeline_df.filter((sign != 0) | (is_record == 1)), "timeline"
    )

    window = SkewAwareWindow.of(
        timeline_df, ["lane"], ["time", "is_record", "_id", "sign"]
    ).look_back(
        total={"seen": is_record},
        last={"latest": F.when(is_record == 1, F.struct("at", "_id"))},
    )
    return (
        window.rows()
        .filter(is_record == 0)
        .groupBy("_id", "at")
        .agg(
            F.sum(sign * F.col("seen")).alias("sharers"),
            F.max(F.when(F.col("latest.at") >= at - lookback, F.col("latest"))).alias(
                "latest"
            ),
        )
        .filter(F.col("sharers") > 0)
    )


def _shared_keys(memberships_df: DataFrame) -> DataFrame:
    """Collect the `keys` each record shares with others, as numeric ids by descending frequency."""
    memberships_df = materialize(memberships_df, "memberships")
    shared_keys_df = memberships_df.groupBy("key").count().filter(F.col("count") > 1)
    shared_keys_df = materialize(
        shared_keys_df.withColumn("number", F.monotonically_increasing_id()), "keys"
    )
    ranked_keys = F.sort_array(F.collect_list(F.struct("count", "number")), asc=False)[
        "number"
    ]
    joined_df = salted_join(memberships_df, shared_keys_df, "key", spread_by=["_id"])
    return materialize(
        joined_df.groupBy("_id", "at").agg(ranked_keys.alias("keys")), "lists"
    )


def _count_contributions(
    rows: DataFrame, group_key: Column, sign: Column | int, is_record: bool
) -> DataFrame:
    """Build contributions that add `sign` times a group's running count to each record's total.

    If `is_record` is true, the record also increments that group's running count.
    """
    contribution_cols = [
        F.lit(sign).alias("sign"),
        F.lit(int(is_record)).alias("is_record"),
    ]
    return rows.select("_id", "at", group_key.alias("lane"), *contribution_cols)


def _subset_contributions(short_lists_df: DataFrame) -> DataFrame:
    mask = F.col("mask")
    subsets_df = short_lists_df.withColumn(
        "mask", F.expr("explode(sequence(1, shiftleft(1, size(keys)) - 1))")
    )
    subset_keys = F.filter("keys", lambda _, i: F.getbit(mask, i) == 1)
    group_key = F.array_join(subset_keys.cast("array<string>"), ",")
    return _count_contributions(
        subsets_df, group_key, 2 * (F.bit_count(mask) % 2) - 1, is_record=True
    )


def _long_list_contributions(
    key_lists_df: DataFrame, lookback: Column
) -> list[DataFrame]:
    """Build the contributions for pairs in which at least one record has a long key list."""
    exploded_df = key_lists_df.select("*", F.posexplode("keys").alias("place", "key"))
    long_list_keys_df = materialize(
        exploded_df.filter("is_long").select("key").distinct(), "keys"
    )
    exploded_df = semi_join(exploded_df, "key", long_list_keys_df, "key").select(
        "_id",
        "at",
        "is_long",
        "key",
        F.slice("keys", 1, F.col("place")).alias("better"),
    )
    group_key = F.sha2(F.to_json(F.struct("key", "is_long", "better")), 256)
    exploded_df = materialize(exploded_df.withColumn("lane", group_key), "lanes")

    lower_ranked_df = exploded_df.filter(F.size("better") > 0)
    record_groups_df = lower_ranked_df.select("_id", "at", "lane")
    overlaps_df = _overlapping_lanes(lower_ranked_df, lookback)
    double_counted_df = salted_join(
        record_groups_df, overlaps_df, "lane", spread_by=["_id"]
    )
    is_long = F.col("is_long")
    same_size_class, other_size_class = (
        F.concat_ws(":", "key", flag) for flag in (is_long, ~is_long)
    )
    return [
        _count_contributions(
            exploded_df, same_size_class, is_long.cast("int"), is_record=True
        ),
        _count_contributions(exploded_df, other_size_class, 1, is_record=False),
        _count_contributions(lower_ranked_df, F.col("lane"), 0, is_record=True),
        _count_contributions(double_counted_df, F.col("other"), -1, is_record=False),
    ]


def _overlapping_lanes(lower_ranked_df: DataFrame, lookback: Column) -> DataFrame:
    """Return the group pairs (`lane`, `other`) within each key that share a higher-ranked key.

    The groups must occur in the same or adjacent time buckets, and at least one must have long lists.
    """
    period = F.floor(F.col("at") / (lookback + 1)).alias("period")
    groups_df = lower_ranked_df.select(
        "key", "lane", "is_long", "better", period
    ).distinct()
    members_df = groups_df.withColumn("member", F.explode("better")).drop("better")
    nearby_periods = F.explode(
        F.sequence(F.col("period") - 1, F.col("period") + 1)
    ).alias("period")
    long_lists_df = members_df.filter("is_long").select(
        "key", "member", nearby_periods, F.col("lane").alias("other")
    )
    pairs_df = salted_join(
        members_df, materialize(long_lists_df, "lanes"), ["key", "member", "period"]
    )
    symmetric_pairs = F.stack(F.lit(2), "lane", "other", "other", "lane").alias(
        "lane", "other"
    )
    return materialize(pairs_df.select(symmetric_pairs).distinct(), "overlaps")
