"""Aggregation-based upserts, equivalent to applying the rows sequentially."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.sequences import SkewAwareWindow


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    version_col: str | None = None,
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Upsert `source_df`, ordered by `order_cols`, into a table with one row per non-null `key`.

    New keys are inserted. Existing keys take the source values, nulls included, except for the
    `insert_only` columns. With `version_col`, a row is updated only if both versions are non-null
    and differ, even if the source version is older. Target rows and columns absent from
    `source_df` are unchanged, and `order_cols` are not stored.
    """
    value_cols = _value_columns(source_df, key, order_cols)
    candidates_df = _reduce_upsert_candidates(
        source_df, key, order_cols, version_col, insert_only
    )
    if target_df is None:
        return candidates_df.select(key, "_if_new.*")

    joined_df = target_df.withColumn("_known", F.lit(True)).join(
        candidates_df, key, "full"
    )
    is_new = F.col("_known").isNull()
    should_update = _should_overwrite(version_col)
    merge_exprs = {}
    for name in value_cols:
        value = F.when(is_new, F.col("_if_new")[name])
        if name not in insert_only:
            value = value.when(should_update, F.col("_if_known")[name])
        merge_exprs[name] = (
            value.otherwise(F.col(name)) if name in target_df.columns else value
        )
    new_cols = [name for name in value_cols if name not in target_df.columns]
    return joined_df.withColumns(merge_exprs).select(*target_df.columns, *new_cols)


def effective_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    version_col: str | None,
) -> DataFrame:
    """Return only the rows that `upsert` would insert or update, at most one per key.

    `target_df` needs only the key and version columns, which avoids reading or rewriting a remote
    table in full.
    """
    existing_df = target_df.select(
        key, *filter(None, [version_col]), F.lit(True).alias("_known")
    )
    joined_df = _reduce_upsert_candidates(
        source_df, key, order_cols, version_col, ()
    ).join(existing_df, key, "left")
    change = F.when(F.col("_known").isNull(), F.col("_if_new")).when(
        _should_overwrite(version_col), F.col("_if_known")
    )
    return (
        joined_df.select(key, change.alias("_row"))
        .filter(not_null("_row"))
        .select(key, "_row.*")
    )


def _value_columns(
    source_df: DataFrame, key: str, order_cols: Sequence[str]
) -> list[str]:
    return [
        name for name in source_df.columns if name != key and name not in order_cols
    ]


def _reduce_upsert_candidates(
    source_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    version_col: str | None,
    insert_only: Collection[str],
) -> DataFrame:
    """Reduce each key's rows to an insert candidate (`_if_new`) and an update one (`_if_known`).

    With a version column, each version change replaces the row and all other rows are ignored.
    The result is therefore either the last row that changed the version, or the first row if its
    version is null, because a row with a null version is never replaced.
    """
    value_cols = _value_columns(source_df, key, order_cols)
    row = F.struct(*value_cols)
    sort_key = F.struct(*order_cols)
    insert_only_cols = [name for name in value_cols if name in insert_only]
    if version_col is None:
        aggregates = [F.max_by(row, sort_key).alias("_if_known")]
        if insert_only_cols:
            aggregates.append(
                F.min_by(F.struct(*insert_only_cols), sort_key).alias("_first")
            )
        insert_row = F.col("_if_known")
    else:
        version = F.col(version_col)
        source_df = (
            SkewAwareWindow.of(source_df, [key], order_cols)
            .look_back(last={"_before": version})
            .rows()
        )
        version_changed = version.isNotNull() & ~version.eqNullSafe(F.col("_before"))
        aggregates = [
            F.max_by(row, F.when(version_changed, sort_key)).alias("_if_known"),
            F.min_by(row, sort_key).alias("_first"),
            (F.min(version) != F.max(version)).alias("_several_versions"),
        ]
        first_row = F.col("_first")
        insert_row = F.when(first_row[version_col].isNull(), first_row).otherwise(
            F.col("_if_known")
        )
    for name in insert_only_cols:
        insert_row = insert_row.withField(name, F.col("_first")[name])
    return (
        source_df.groupBy(key)
        .agg(*aggregates)
        .withColumn("_if_new", insert_row)
        .drop("_first")
    )


def _should_overwrite(version_col: str | None) -> Column:
    if version_col is None:
        return F.col("_if_known").isNotNull()
    version_differs = F.col("_several_versions") | (
        F.col("_if_known")[version_col] != F.col(version_col)
    )
    return F.col(version_col).isNotNull() & version_differs
