"""Skew-aware window calculations that split hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.skew import is_small, splits_per_key, reusable
from caseloom.session import shuffle_tasks
from caseloom.sources.scratch import materialize

_SLICE = "_slice"
_KEY = "_sliced_key"
_CARRIED = "_carried"

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `keys` and sorted by `order` (ascending, nulls first, no ties).

    Non-skewed keys use a regular window. Hot keys are range-partitioned into evenly sized slices.
    Each slice is windowed separately, then combined with the aggregates of preceding slices from
    a summary table with one row per slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None
    is_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> SkewAwareWindow:
        """Create a window over `df`, detecting and slicing hot keys if the input is large."""
        num_splits = None if is_small(df) else splits_per_key(df, keys)
        if num_splits is None:
            return cls(tuple(keys), tuple(order_cols), df, None)
        num_tasks = shuffle_tasks(df.sparkSession)
        skewed_df = df.filter(num_splits > 1).repartitionByRange(
            num_tasks, *keys, *order_cols
        )
        # Range bounds are resampled on each evaluation, so materialize to keep the slices stable.
        sliced_df = materialize(
            skewed_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        sliced_df = sliced_df.withColumn(_KEY, F.struct(*keys))
        return cls(
            tuple(keys), tuple(order_cols), df.filter(num_splits == 1), sliced_df
        )

    def look_back(
        self,
        last: NamedColumns | None = None,
        total: NamedColumns | None = None,
        overall: NamedColumns | None = None,
    ) -> SkewAwareWindow:
        """Add window aggregates over the rows with the same key.

        `last`: the last non-null value among preceding rows, null if there is none.
        `total`: the sum over preceding rows, 0 if there are none.
        `overall`: the sum over all rows of the key, 0 if all values are null.
        """
        last = last or {}
        total = total or {}
        overall = overall or {}
        window_exprs = _window_expressions(
            Window.partitionBy(*self.keys).orderBy(*self.order), last, total, overall
        )
        sliced_df = (
            None if self.sliced is None else self._across_slices(last, total, overall)
        )
        unskewed_df = self.ordinary.withColumns(window_exprs)
        return replace(self, ordinary=unskewed_df, sliced=sliced_df, is_placed=True)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_KEY, _SLICE))

    def _across_slices(
        self, last: NamedColumns, total: NamedColumns, overall: NamedColumns
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_df = self.sliced.groupBy(_SLICE, _KEY).agg(
            *[
                F.max_by(v, F.when(v.isNotNull(), sort_key)).alias(n)
                for n, v in last.items()
            ],
            *[F.sum(v).alias(n) for n, v in {**total, **overall}.items()],
        )
        key_window = Window.partitionBy(_KEY)
        summary_cols = [
            {name: F.col(name) for name in exprs} for exprs in (last, total, overall)
        ]
        carry_cols = [
            v.alias(n)
            for n, v in _window_expressions(
                key_window.orderBy(_SLICE), *summary_cols
            ).items()
        ]
        spans_slices = F.count("*").over(key_window) > 1
        carry_df = summary_df.select(
            _SLICE, _KEY, F.when(spans_slices, F.struct(*carry_cols)).alias(_CARRIED)
        )
        # Only a slice's first and last keys can span slices, so this has at most two rows per slice.
        carry_df = F.broadcast(carry_df.filter(not_null(_CARRIED)))

        slice_exprs = _window_expressions(
            Window.partitionBy(_SLICE, _KEY).orderBy(*self.order), last, total, overall
        )
        carry = F.col(_CARRIED)
        combined_exprs = {
            **{name: F.coalesce(slice_exprs[name], carry[name]) for name in last},
            **{
                name: slice_exprs[name] + F.coalesce(carry[name], F.lit(0))
                for name in total
            },
            **{name: F.coalesce(carry[name], slice_exprs[name]) for name in overall},
        }
        partitioned_df = (
            self.sliced if self.is_placed else _repartition_by_slice(self.sliced)
        )
        return (
            partitioned_df.join(carry_df, [_SLICE, _KEY], "left")
            .withColumns(combined_exprs)
            .drop(_CARRIED)
        )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Partition directly by slice id; hashing would give some tasks several slices and others none."""
    return sliced_df.repartitionById(shuffle_tasks(sliced_df.sparkSession), _SLICE)


def _window_expressions(
    window: WindowSpec, last: NamedColumns, total: NamedColumns, overall: NamedColumns
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            name: F.last(v, ignorenulls=True).over(preceding_frame)
            for name, v in last.items()
        },
        **{
            name: F.coalesce(F.sum(v).over(preceding_frame), F.lit(0))
            for name, v in total.items()
        },
        **{
            name: F.coalesce(F.sum(v).over(full_frame), F.lit(0))
            for name, v in overall.items()
        },
    }


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `value_cols`; null for a key's first row."""
    return (
        SkewAwareWindow.of(df, keys, order_cols)
        .look_back(last={"previous": F.struct(*value_cols)})
        .rows()
    )


def with_group_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    member_cols: Sequence[str],
    **totals: Column,
) -> DataFrame:
    """Add per-group sums to aggregated rows, uniquely identified within a group by `member_cols`."""
    window = SkewAwareWindow.of(reusable(counts_df, "counts"), keys, member_cols)
    return window.look_back(overall=totals).rows()


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    max_gap: Column,
) -> DataFrame:
    """Split each key's rows into sessions in which consecutive rows are at most `max_gap` apart.

    Adds `run`, a struct of `time_col` and `tiebreak_col` from the session's first row, and
    `place_in_run`, the 0-based position within the session.
    """
    window = SkewAwareWindow.of(df, keys, [time_col, tiebreak_col]).look_back(
        last={"_time_before": F.col(time_col)}, total={"_place": F.lit(1)}
    )
    is_same_session = F.coalesce(
        F.col(time_col) - F.col("_time_before") <= max_gap, F.lit(False)
    )
    start_marker = F.when(
        ~is_same_session,
        F.struct(F.struct(time_col, tiebreak_col).alias("run"), "_place"),
    )
    session_start = F.coalesce(start_marker, F.col("_opened"))
    return (
        window.look_back(last={"_opened": start_marker})
        .rows()
        .withColumns(
            {
                "run": session_start["run"],
                "place_in_run": F.col("_place") - session_start["_place"],
            }
        )
        .drop("_time_before", "_place", "_opened")
    )


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number by `order_cols` without shuffling to a single partition.

    Rows are numbered within range partitions; only the partition row counts are collected.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        _SLICE, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    sizes = dict(partitioned_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.lit(list(offsets)).cast("array<long>")[F.col(_SLICE)]
    local_row_number = F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(*order_cols)
    )
    return (
        _repartition_by_slice(partitioned_df)
        .withColumn(output_col, offset + local_row_number)
        .drop(_SLICE)
    )
