"""Parsing of raw JSON documents whose values may not match the declared schema.

`from_json` coerces any value in a string field to a string and fails the record when one field has
the wrong type. Parsing to a variant first allows each field to be validated independently.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caseloom.functions.binding import let
from caseloom.functions.dates import epoch_timestamp, iso_timestamp
from caseloom.functions.json_text import (
    is_single_json_object,
    deduplicate_json_keys,
    end_sentinel,
)


def parse_object(text: Column) -> Column:
    """Parse the text as a variant if it is exactly one JSON object; otherwise return null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which must parse as the second element.

    Only rejected inputs go through the fallback parse, which keeps the last value of a duplicate
    key. Valid JSON that exceeds Spark's limits, such as 20 million characters in a string, fails
    the job.
    """
    sentinel = end_sentinel(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(items: Column) -> Column:
        is_valid = (_try_variant_get(items, "$[1]", "string") == sentinel) & _is_object(
            items, "$[0]"
        )
        return F.when(is_valid, _try_variant_get(items, "$[0]", "variant"))

    error_message = F.concat(
        F.lit("This document is too large to parse: "), F.left(text, F.lit(200))
    )
    fallback = F.coalesce(
        F.from_json(deduplicate_json_keys(text), "variant"),
        F.raise_error(error_message),
    )
    return F.coalesce(
        let(wrapped, unwrap), F.when(is_single_json_object(text), fallback)
    )


def decode_field(
    document: Column,
    field: StructField,
    integer_text: Collection[str] = (),
    native_dates: bool = False,
    loose_numbers: bool = True,
) -> Column:
    """Decode a top-level field of a parsed document to its declared type.

    Field names are case-sensitive. Missing values and type mismatches become null. At any depth,
    `{"$oid": x}` decodes to the string x, timestamps are ISO strings, and integers may appear as
    17, 17.0 or, with `loose_numbers`, "17". String fields listed in `integer_text` also accept
    integers, cast to string. With `native_dates`, a date may be wrapped as `{"$date": ...}`.
    """

    def decode(value: Column, path: str, name: str, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            subfields = [
                decode(
                    value,
                    f'{path}["{subfield.name}"]',
                    subfield.name,
                    subfield.dataType,
                )
                for subfield in data_type
            ]
            return F.when(_is_object(value, path), F.struct(*subfields).cast(data_type))
        if isinstance(data_type, ArrayType):
            items = _try_variant_get(value, path, "array<variant>")
            return F.transform(
                items, lambda item: decode(item, "$", name, data_type.elementType)
            )
        scalar = _decode_scalar(value, path, data_type, name in integer_text)
        if native_dates and isinstance(
            data_type, (TimestampNTZType, DateType, StringType)
        ):
            return F.coalesce(
                scalar, _native_date(value, f'{path}["$date"]').cast(data_type)
            )
        if not loose_numbers and isinstance(data_type, NumericType):
            return F.when(get_json_string(value, path).isNull(), scalar)
        return scalar

    return decode(document, f'$["{field.name}"]', field.name, field.dataType).alias(
        field.name
    )


def _decode_scalar(
    value: Column, path: str, data_type: DataType, allow_integer: bool
) -> Column:
    def has_type(variant_type: str) -> Column:
        return (
            F.schema_of_variant(_try_variant_get(value, path, "variant"))
            == variant_type
        )

    if isinstance(data_type, StringType):
        fallback = F.when(
            has_type("OBJECT<`$oid`: STRING>"),
            get_json_string(value, f'{path}["$oid"]'),
        )
        if allow_integer:
            fallback = fallback.when(
                has_type("BIGINT"), _try_variant_get(value, path, "string")
            )
        return F.coalesce(get_json_string(value, path), fallback)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return let(get_json_string(value, path), iso_timestamp).cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(has_type("BOOLEAN"), _try_variant_get(value, path, "boolean"))
    if isinstance(data_type, IntegralType):
        text = _try_variant_get(value, path, "string")
        is_integer = text.rlike(r"\A-?[0-9]+(\.0+)?\z")
        return F.when(is_integer, F.substring_index(text, ".", 1).try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return _try_variant_get(value, path, "string").try_cast(data_type)
    raise TypeError(f"Documents cannot hold a field of type {data_type.simpleString()}")


def _native_date(value: Column, path: str) -> Column:
    """Parse an Extended JSON date: an ISO string or epoch milliseconds (plain or `$numberLong`)."""
    millis = F.coalesce(
        _try_variant_get(value, f'{path}["$numberLong"]', "long"),
        _try_variant_get(value, path, "long"),
    )
    return F.coalesce(
        let(get_json_string(value, path), iso_timestamp), epoch_timestamp(millis)
    )


def get_json_string(value: Column, path: str = "$") -> Column:
    """Return the JSON string at `path`, or null for any other type.

    The binary cast acts as a type check: any value casts to string, but only strings to binary.
    """
    return _try_variant_get(value, path, "binary").cast("string")


def get_top_level_fields(document: Column) -> Column:
    """Return a parsed document's top-level fields as a map of variants, keeping explicit nulls."""
    return document.cast("map<string,variant>")


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    outer_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, outer_type), F.lit("number"))


def _try_variant_get(value: Column, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, path, target_type)


def _is_object(value: Column, path: str) -> Column:
    return _try_variant_get(value, path, "struct<>").isNotNull()
