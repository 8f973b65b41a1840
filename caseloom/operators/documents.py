"""Parse a raw JSON string column into typed columns or one row per field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.functions.documents import (
    decode_field,
    get_top_level_fields,
    json_type_of,
    parse_object,
)
from caseloom.functions.json_text import parse_fields_as_text


def parse_documents(df: DataFrame, json_col: str = "doc") -> DataFrame:
    """Add a `parsed` variant column, null unless `json_col` is a single complete JSON object.

    Exploding a one-element array stops Catalyst from inlining the parse into downstream filters.
    """
    return df.withColumn("parsed", F.explode(F.array(parse_object(F.col(json_col)))))


def decode_documents(
    parsed_df: DataFrame,
    schema: StructType,
    keep_cols: Sequence[str] = (),
    **decode_options,
) -> DataFrame:
    """Select `keep_cols` and the `schema` fields from each successfully parsed document.

    `decode_options` are passed to `decode_field`.
    """
    fields = [
        decode_field(F.col("parsed"), field, **decode_options) for field in schema
    ]
    return parsed_df.filter(F.col("parsed").isNotNull()).select(*keep_cols, *fields)


def extract_field_map(json_col: str = "doc") -> Column:
    """Map each top-level field name of a parsed document to a struct of `kind` and `valor`.

    `kind` is the JSON type and `valor` is the value as text; see `parse_fields_as_text`.
    """
    return F.map_zip_with(
        get_top_level_fields(F.col("parsed")),
        parse_fields_as_text(F.col(json_col)),
        lambda _, value, text: F.struct(
            json_type_of(value).alias("kind"), text.alias("valor")
        ),
    )


def unnest_fields(
    parsed_df: DataFrame, keep_cols: Sequence[str], json_col: str = "doc"
) -> DataFrame:
    """Explode each valid document into one row per top-level field (`campo`, `kind`, `valor`)."""
    fields_df = parsed_df.select(
        *keep_cols, F.explode(extract_field_map(json_col)).alias("campo", "field")
    )
    return fields_df.select(*keep_cols, "campo", "field.*")
