"""Semi joins, anti joins and lookups against tables with one row per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.operators.reshape import as_column
from caseloom.operators.sieve import prefilter_join
from caseloom.operators.skew import fits_broadcast, salted_join

_KEY = "_lookup_key"
_MATCH = "_match"

Values = Mapping[str, Column | str]


def semi_join(
    df: DataFrame, key: str, keys_df: DataFrame, right_key: str = "_id"
) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, shuffling few or no unmatched rows."""
    prefiltered = prefilter_join(
        df, key, keys_df.select(F.col(right_key).alias(_KEY)), _KEY
    )
    return prefiltered.suspects.join(
        prefiltered.keys, F.col(key) == F.col(_KEY), "left_semi"
    )


def anti_join(
    df: DataFrame, key: str, right_df: DataFrame, right_key: str, condition: Column
) -> DataFrame:
    """Return the rows with no match in `right_df` on both the join key and `condition`."""
    prefiltered = prefilter_join(df, key, right_df, right_key)
    join_condition = (F.col(key) == F.col(right_key)) & condition
    unmatched_df = prefiltered.suspects.join(
        prefiltered.keys, join_condition, "left_anti"
    )
    return (
        unmatched_df
        if prefiltered.cleared is None
        else prefiltered.cleared.unionByName(unmatched_df)
    )


def look_up(
    df: DataFrame,
    key: Column | str,
    lookup_df: DataFrame,
    values: Values,
    table_key: Column | str = "_id",
) -> DataFrame:
    """Set columns from the `lookup_df` row matching `key`, or to null if there is no match."""
    lookup_exprs = {name: F.col(_MATCH)[name] for name in values}
    return (
        _match(df, key, lookup_df, values, table_key)
        .withColumns(lookup_exprs)
        .drop(_KEY, _MATCH)
    )


def update_from(
    df: DataFrame,
    key: Column | str,
    lookup_df: DataFrame,
    values: Values,
    table_key: Column | str = "_id",
) -> DataFrame:
    """Overwrite columns of matched rows, even with null, like SQL's `UPDATE ... FROM`.

    Unmatched rows are unchanged. Columns not already in `df` default to null.
    """
    match = F.col(_MATCH)
    existing_cols = set(df.columns)
    update_exprs = {
        name: (
            F.when(match.isNull(), F.col(name)).otherwise(match[name])
            if name in existing_cols
            else match[name]
        )
        for name in values
    }
    return (
        _match(df, key, lookup_df, values, table_key)
        .withColumns(update_exprs)
        .drop(_KEY, _MATCH)
    )


def _match(
    df: DataFrame,
    key: Column | str,
    lookup_df: DataFrame,
    values: Values,
    table_key: Column | str,
) -> DataFrame:
    value_struct = F.struct(
        *[as_column(value).alias(name) for name, value in values.items()]
    )
    right_df = lookup_df.select(
        as_column(table_key).alias(_KEY), value_struct.alias(_MATCH)
    )
    left_df = df.withColumn(_KEY, as_column(key))
    if isinstance(key, str) and key == "_id":
        # The primary key is unique, so it cannot be skewed.
        right_df = right_df.hint("broadcast" if fits_broadcast(right_df) else "merge")
        return left_df.join(right_df, _KEY, "left")
    return salted_join(
        left_df, right_df, _KEY, "left", ["_id"] if "_id" in df.columns else None
    )
