"""Clean IDs, dates, missing-value markers and column names, without triggering a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from caseloom.functions.dates import clock_time, iso_timestamp, utc_timestamp
from caseloom.functions.text import MISSING_MARKERS

# Substring common to the lowercased audit timestamp names: createdAt, updatedAt, deletedAt.
AUDIT_TIMESTAMP_MARKER = "tedat"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_ids(df: DataFrame) -> DataFrame:
    """Convert ObjectIds stored as `{"$oid": x}` or binary to strings, at any nesting depth."""
    normalized_cols = {
        field.name: _ids_to_strings(column(field.name), field.dataType)
        for field in df.schema
        if _contains_ids(field.dataType)
    }
    return df.withColumns(normalized_cols) if normalized_cols else df


def _is_id_type(dtype: DataType) -> bool:
    is_oid_struct = isinstance(dtype, StructType) and dtype.names == ["$oid"]
    return is_oid_struct or isinstance(dtype, BinaryType)


def _contains_ids(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _contains_ids(dtype.elementType)
    fields = dtype.fields if isinstance(dtype, StructType) else []
    return _is_id_type(dtype) or any(_contains_ids(field.dataType) for field in fields)


def _ids_to_strings(value: Column, dtype: DataType) -> Column:
    if not _contains_ids(dtype):
        return value
    if isinstance(dtype, BinaryType):
        return F.lower(F.hex(value))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda item: _ids_to_strings(item, dtype.elementType))
    if _is_id_type(dtype):
        return value["$oid"].cast("string")
    fields = [_ids_to_strings(value[f.name], f.dataType).alias(f.name) for f in dtype]
    return F.when(value.isNotNull(), F.struct(*fields))


def parse_timestamps(
    df: DataFrame, columns: Collection[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Convert `columns` to UTC timestamps.

    Strings are parsed as ISO first, then with `formats`. Unparseable values become null.
    """

    def parse_column(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StringType):
            fallbacks = [
                F.try_to_timestamp(value, F.lit(f)).cast("timestamp_ntz")
                for f in formats
            ]
            return F.coalesce(iso_timestamp(value), *fallbacks)
        if isinstance(dtype, TimestampType):
            return utc_timestamp(value)
        return (value if isinstance(dtype, DateType) else F.lit(None)).cast(
            "timestamp_ntz"
        )

    dtypes = {name: df.schema[name].dataType for name in columns}
    parsed_cols = {
        name: parse_column(column(name), dtype)
        for name, dtype in dtypes.items()
        if not isinstance(dtype, TimestampNTZType)
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def parse_audit_timestamps(
    df: DataFrame, columns: Collection[str] | None = None, formats: Sequence[str] = ()
) -> DataFrame:
    """Apply `parse_timestamps` to `columns`, defaulting to audit timestamps detected by name."""
    if columns is None:
        columns = [
            name for name in df.columns if AUDIT_TIMESTAMP_MARKER in name.lower()
        ]
    return parse_timestamps(df, columns, formats)


def parse_times(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Normalize manually entered times of day to `HH:mm:ss`. Unparseable values become null."""
    return df.withColumns({name: clock_time(column(name)) for name in columns})


def nullify_missing_values(
    df: DataFrame, exclude: Collection[str] = ("_id",)
) -> DataFrame:
    """Replace NaN and the exact strings 'NaN' and 'NaT' with null, in top-level columns only."""
    cleaned_cols = {}
    for field in df.schema:
        value = column(field.name)
        if field.name in exclude:
            continue
        if isinstance(field.dataType, StringType):
            cleaned_cols[field.name] = F.when(~value.isin(*MISSING_MARKERS), value)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            cleaned_cols[field.name] = F.when(~F.isnan(value), value)
    return df.withColumns(cleaned_cols)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names. Raise ValueError if this would produce duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names differ only in case: {', '.join(duplicates)}")
    return df.toDF(*names)
