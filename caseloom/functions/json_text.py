"""Workarounds for limitations of Spark's JSON parsers, applied to the raw JSON text.

The built-in parsers reject or mishandle duplicate keys, and they reformat numbers and emoji.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseloom.functions.binding import let

_MAX_DEPTH = 24
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches an array or object containing unquoted text, strings and `%s`, the next nesting level.
_BRACKETS = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|%s)*+[\]}}]'
_NESTED = reduce(lambda inner, _: _BRACKETS % inner, range(_MAX_DEPTH), "(?!)")
_VALUE = rf'(?:{_STRING}|{_NESTED}|[^\s,"\[\]{{}}]++)'
# In compact JSON, matches a member whose key recurs later in the same object, or a string to skip.
_DUPLICATE_KEY_MEMBER = (
    rf"({_STRING}):{_VALUE},(?=(?:(?!\1){_STRING}:{_VALUE},)*+\1)|({_STRING})"
)
_NEXT_MEMBER = rf"\G\s*[{{,]\s*{_STRING}\s*:\s*({_VALUE})"
# Tokens the parser reformats: decimals, exponents, negative zero and non-BMP characters like emoji.
_REFORMATTED_TOKEN = r"[0-9][.eE]|-0|[\x{10000}-\x{10FFFF}]"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def end_sentinel(text: Column) -> Column:
    """Return a numeric sentinel to append, which a parser only reaches if the text is complete."""
    return F.xxhash64(text).cast("string")


def is_single_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, regardless of size or duplicate keys."""
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"seal":'), end_sentinel(text), F.lit("}]")
    )

    def is_valid(items: Column) -> Column:
        return F.get(items, 0).isNotNull() & (
            F.get(items, 1)["seal"] == end_sentinel(text)
        )

    return let(
        F.from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS),
        is_valid,
    )


def parse_array_items(text: Column) -> Column:
    """Parse exactly one JSON array into an array of strings; return null for any other input."""
    wrapped = F.concat(F.lit("["), text, F.lit(",["), end_sentinel(text), F.lit("]]"))

    def unwrap(arrays: Column) -> Column:
        return F.when(
            F.get(F.get(arrays, 1), 0) == end_sentinel(text), F.get(arrays, 0)
        )

    return let(
        F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS), unwrap
    )


def deduplicate_json_keys(text: Column) -> Column:
    """Remove duplicate keys at any depth of a JSON object string, keeping the last occurrence."""
    return F.regexp_replace(F.get_json_object(text, "$"), _DUPLICATE_KEY_MEMBER, "$2")


def parse_fields_as_text(text: Column) -> Column:
    """Parse an object's top-level fields into a map of strings, keeping the last value per key.

    Strings are unquoted and other values are returned as compact JSON. Unlike a variant, this
    preserves nested key order and the original formatting of numbers and emoji.
    """

    def restore_formatting(parsed: Column, raw: Column) -> Column:
        outside_strings = F.regexp_replace(
            raw, r'"(?:[^"\\\x{10000}-\x{10FFFF}]++|\\.)*+"', ""
        )
        is_reformatted = ~raw.startswith('"') & outside_strings.rlike(
            _REFORMATTED_TOKEN
        )
        compact = F.regexp_replace(raw, rf"({_STRING})|\s+", "$1")
        return F.when(is_reformatted, compact).otherwise(parsed)

    def deduplicate_fields(keys: Column, values: Column) -> Column:
        distinct_keys = F.array_distinct(keys)
        last_positions = F.transform(
            distinct_keys, lambda key: -F.array_position(F.reverse(keys), key)
        )
        last_values = F.transform(
            last_positions, lambda pos: F.element_at(values, pos.cast("int"))
        )
        has_duplicates = F.size(distinct_keys) < F.size(keys)
        return F.map_from_arrays(
            distinct_keys, F.when(has_duplicates, last_values).otherwise(values)
        )

    def build_field_map(fields: Column) -> Column:
        raw_values = F.slice(
            F.regexp_extract_all(text, F.lit(_NEXT_MEMBER), 1), 1, F.size(fields)
        )
        values = F.zip_with(F.map_values(fields), raw_values, restore_formatting)
        return let(values, lambda bound: deduplicate_fields(F.map_keys(fields), bound))

    return let(F.from_json(text, "map<string,string>"), build_field_map)
