"""Reshape DataFrames: conform to a schema, derive columns, unnest and pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the `schema` columns in order, filling missing ones with null and dropping extras.

    Names match case-sensitively. Values that cannot be cast to the declared type become null.
    """
    aliases = {name: f"_{i}" for i, name in enumerate(df.columns)}
    values = [
        F.col(aliases[f.name]) if f.name in aliases else F.lit(None) for f in schema
    ]
    return df.toDF(*aliases.values()).select(
        [
            value.try_cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        ]
    )


def derive_columns(
    df: DataFrame, exprs: Mapping[str, Column | str] | None
) -> DataFrame:
    """Add or replace columns, given as expressions or field paths.

    All expressions are evaluated on the original row, so one may replace a column another reads.
    """
    if not exprs:
        return df
    return df.withColumns({name: as_column(value) for name, value in exprs.items()})


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def unnest(
    df: DataFrame,
    array_col: Column | str,
    keep_cols: Sequence[Column | str],
    output_col: str = "element",
    pad_empty: bool = False,
) -> DataFrame:
    """Explode an array into rows of `keep_cols`, a 1-based `ordinal` and the element.

    A null or empty array yields no rows, or with `pad_empty` one row with a null ordinal and element.
    """
    explode = F.posexplode_outer if pad_empty else F.posexplode
    exploded_df = df.select(*keep_cols, explode(array_col).alias("ordinal", output_col))
    return exploded_df.withColumn("ordinal", F.col("ordinal") + 1)


def stack_structs(key_col: str, structs: Mapping[str, Column]) -> Column:
    """Generate one row per entry of `structs`, with the struct's fields and its key in `key_col`."""
    return F.inline(
        F.array(
            *[struct.withField(key_col, F.lit(key)) for key, struct in structs.items()]
        )
    )


@dataclass(frozen=True)
class Attribute:
    """Source of a pivoted column: the `field` column of rows whose type is `type_name`."""

    type_name: str
    field: str


def pivot_attributes(
    type_col: str, attributes: Mapping[str, Attribute], latest_by: Column | None = None
) -> list[Column]:
    """Build aggregates that pivot attribute rows into one column per attribute in a single pass.

    Each returns the maximum non-null value or, given `latest_by`, the last one in that order.
    """
    aggregates = []
    for name, attribute in attributes.items():
        value = F.when(F.col(type_col) == attribute.type_name, F.col(attribute.field))
        if latest_by is None:
            aggregates.append(F.max(value).alias(name))
        else:
            aggregates.append(
                F.max_by(value, F.when(value.isNotNull(), latest_by)).alias(name)
            )
    return aggregates
