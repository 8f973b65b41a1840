"""Data entry audits: missing values, placeholders, invalid dates and duplicate submissions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.ages import age_in_years
from caseloom.functions.dates import (
    clock_time,
    iso_timestamp,
    leading_date,
    seconds_interval,
)
from caseloom.functions.nulls import not_null
from caseloom.functions.text import MISSING_MARKERS
from caseloom.operators.lookup import look_up
from caseloom.operators.reshape import stack_structs, unnest
from caseloom.operators.sequences import sessionize
from caseloom.operators.skew import reusable
from caseloom.sources.collections import Source

Parser = Callable[[Column], Column]

TYPED_PERSON_FIELDS = (
    "identificacion",
    "nombre",
    "apellido",
    "domicilio.provincia",
    "domicilio.localidad",
    "domicilio.direccion",
    "infoDemografica.edad",
    "infoDemografica.nacionalidad",
    "infoDemografica.ocupacion",
)


def profile_text_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Profile each text field: null, blank, NaN-marker and filled counts, plus value statistics.

    All metrics are exact and derive from value counts computed for every field in a single scan.
    """
    fields = df.select(*paths)
    counts = (
        fields.unpivot([], fields.columns, "campo", "value")
        .groupBy("campo", "value")
        .count()
    )
    field_name = F.explode(F.lit(fields.columns))
    counts = counts.union(
        df.sparkSession.range(1).select(field_name, F.lit(None), F.lit(0))
    )

    value, count = F.col("value"), F.col("count")
    category = (
        F.when(value.isNull(), "null")
        .when(F.trim(value) == "", "blank")
        .when(value.isin(*MISSING_MARKERS), "nan")
        .otherwise("filled")
    )
    is_filled = category == "filled"
    return counts.groupBy("campo").agg(
        *[
            F.sum(F.when(category == name, count).otherwise(0)).alias(f"{name}_values")
            for name in ("null", "blank", "nan", "filled")
        ],
        F.count_if(is_filled).alias("distinct_values"),
        F.max(F.when(is_filled, F.length(value))).alias("max_length"),
        F.min_by(value, F.when(is_filled, F.struct(-count, value))).alias("top_value"),
        F.max(F.when(is_filled, count)).alias("top_count"),
    )


def find_attribute_date_violations(
    collections: Mapping[str, DataFrame], attribute_types: DataFrame
) -> DataFrame:
    """Return embedded attributes whose date fails validation against their type's `tieneFecha`."""

    def explode_attributes(origin: str) -> DataFrame:
        parent_cols = [F.lit(origin).alias("origin"), F.col("_id").alias("parent_id")]
        fields = F.arrays_zip(
            *[F.col(f"metadatos.{name}").alias(name) for name in ("tipo", "fecha")]
        )
        exploded = unnest(collections[origin], fields, parent_cols)
        return exploded.select("origin", "parent_id", "ordinal", "element.*")

    attributes = reduce(DataFrame.unionByName, map(explode_attributes, collections))
    enriched = look_up(
        attributes,
        "tipo",
        attribute_types,
        {"known": F.lit(True), "dated": "tieneFecha"},
    )
    has_date = F.coalesce(F.col("fecha") != "", F.lit(False))
    violation = (
        F.when(F.col("known").isNull(), "unknown_type")
        .when(F.col("dated") & ~has_date, "missing_date")
        .when(has_date & leading_date(F.col("fecha")).isNull(), "bad_date")
        .when(has_date & ~F.col("dated"), "unexpected_date")
    )
    return enriched.select(*attributes.columns, violation.alias("problem")).filter(
        not_null("problem")
    )


def count_parse_failures(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Count the non-null values that fail to parse, grouped by field and `pattern`.

    The pattern masks every digit as 9, so values formatted like `7/5/2024` are grouped as one
    input format to fix at the source or support in the parser.
    """
    parse_results = {
        path: F.struct(
            F.col(path).alias("text"), parse(F.col(path)).isNull().alias("failed")
        )
        for path, parse in parsers.items()
    }
    failures = (
        df.select(stack_structs("campo", parse_results))
        .filter(F.col("failed"))
        .filter(not_null("text"))
    )
    pattern = F.translate("text", "012345678", "9" * 9).alias("pattern")
    return failures.groupBy("campo", pattern).agg(
        F.count("*").alias("occurrences"), F.min("text").alias("example")
    )


def find_resubmitted_entries(
    entries: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Return duplicate entries submitted in quick succession, each with the original entry's id.

    Content is compared by SHA-256 digest to avoid shuffling long descriptions.
    """
    content = F.to_json(F.struct("usuario", "estado", "descripcion"))
    submissions = entries.filter(not_null("peticion", "fecha")).select(
        "_id", "peticion", "fecha", F.unhex(F.sha2(content, 256)).alias("content")
    )
    sessions = sessionize(
        reusable(submissions, "forms"),
        ["peticion", "content"],
        "fecha",
        "_id",
        seconds_interval(max_gap_seconds),
    )
    return sessions.filter(F.col("place_in_run") > 0).select(
        "_id",
        "peticion",
        F.col("run._id").alias("original_id"),
        F.col("place_in_run").cast("int").alias("copy_number"),
    )


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile completeness, cardinality and top values of affected people's free-text fields."""
    return profile_text_fields(
        Source(spark, source_dir).read("personaafectadas"), TYPED_PERSON_FIELDS
    )


def metadata_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find request and entry attributes with a missing, unparseable or unexpected date."""
    source = Source(spark, source_dir)
    collections = {name: source.read(name) for name in ("peticions", "avances")}
    return find_attribute_date_violations(collections, source.read("tipometadatos"))


def double_submitted_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate submissions of progress entries, which inflate the marts."""
    return find_resubmitted_entries(Source(spark, source_dir).read("avances"))


def unreadable_value_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the date, time and age formats that fail to parse and are loaded as null."""
    read = Source(spark, source_dir).read
    datetime_failures = count_parse_failures(
        read("peticions"), {"fecha": iso_timestamp, "hora": clock_time}
    )
    age_failures = count_parse_failures(
        read("personaafectadas"), {"infoDemografica.edad": age_in_years}
    )
    return datetime_failures.unionByName(age_failures)
