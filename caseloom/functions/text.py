"""Column expressions for free text and ID arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that DataFrame libraries produce when casting a missing value to text.
MISSING_MARKERS = ("NaN", "NaT")


def drop_null_ids(ids: Column) -> Column:
    """Remove null elements from an array; return an empty array for null input."""
    return F.coalesce(F.array_compact(ids), F.array())


def join_ids(ids: Column) -> Column:
    """Join non-null array elements with commas; return '' for a null or empty array."""
    return F.concat_ws(",", ids)


def count_elements(items: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join both names with a space, treating nulls as empty so the result is never null."""
    return F.concat_ws("", first_name, F.lit(" "), last_name)


def judicial_department(name: Column) -> Column:
    """Extract the department from an `office - department` court name; '' if it has no hyphen."""
    return F.trim(F.split_part(name, F.lit("-"), F.lit(2)))


def paper_number(text: Column) -> Column:
    """Normalize an identity document number to digits without leading zeros; null if empty."""
    digits = F.regexp_replace(text, r"\A[^1-9]+|[^0-9]+", "")
    return F.nullif(digits, F.lit(""))


def fold(text: Column) -> Column:
    """Normalize Spanish text for matching: lowercase it and remove accents and extra spaces."""
    translated = F.translate(F.lower(text), "áéíóúüñ", "aeiouun")
    unaccented = F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
    return F.trim(F.regexp_replace(unaccented, " +", " "))


def words(text: Column) -> Column:
    """Tokenize text into normalized alphabetic words; return an empty array for null input."""
    return F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
