"""Exact edit-distance join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.skew import salted_join


def edit_distance_join(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all distinct string pairs within `max_distance` edits, with their `distance`.

    Each right string is split into `max_distance + 1` segments. The edits cannot affect them all,
    so a match contains one segment unchanged and shifted by at most `max_distance` positions (Li,
    Deng, Wang and Feng, "Pass-Join", VLDB 2011). Levenshtein distance is computed only for
    candidate pairs that share such a segment.
    """
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))

    def hash_segment(text_col: str, length: Column, shift: Column) -> Column:
        start, end = (
            F.floor(length * (F.col("part") + n) / (max_distance + 1)) for n in (0, 1)
        )
        segment = F.substring(
            text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )
        return F.xxhash64(length, "part", segment).alias("segment")

    index_df = (
        right_df.select(right_col)
        .filter(not_null(right_col))
        .distinct()
        .withColumn("part", segment_indices)
        .select(right_col, hash_segment(right_col, F.length(right_col), F.lit(0)))
    )

    shift = F.col("shift")
    length_diff = F.col("longer_by")
    probes_df = (
        left_df.select(left_col)
        .filter(not_null(left_col))
        .distinct()
        .withColumn("longer_by", offsets)
        .withColumn("shift", offsets)
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= max_distance)
        .withColumn("part", segment_indices)
        .select(
            left_col, hash_segment(left_col, F.length(left_col) - length_diff, shift)
        )
    )
    candidates_df = salted_join(probes_df, index_df, "segment").select(
        left_col, right_col
    )
    distance = F.levenshtein(left_col, right_col, max_distance)
    return (
        candidates_df.withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )
