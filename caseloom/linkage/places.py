"""Fuzzy-match free-text place names to the list of facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.functions.text import fold
from caseloom.operators.fuzzy import edit_distance_join
from caseloom.operators.skew import broadcast_if_small, reusable, salted_join
from caseloom.plans.requests import complexes_by_name
from caseloom.sources.collections import Source


def match_places(
    requests: DataFrame, units: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find the nearest facility name within `max_distance` edits for requests with no exact match.

    Each distinct spelling is matched once, regardless of how many requests use it.
    """
    facilities = complexes_by_name(units).filter(not_null("nombre"))
    request_places = requests.select(
        "_id", F.col("lugar.nombre").alias("lugar")
    ).filter(not_null("lugar"))
    facility_names = broadcast_if_small(
        facilities.select(F.col("nombre").alias("lugar"))
    )
    unmatched = (
        request_places.select("lugar")
        .distinct()
        .join(facility_names, "lugar", "left_anti")
    )
    unmatched = reusable(
        unmatched.withColumn("place", fold(F.col("lugar"))), "spellings"
    )

    facilities = facilities.withColumn("facility", fold(F.col("nombre")))
    candidates = edit_distance_join(
        unmatched, "place", facilities, "facility", max_distance
    )
    match = F.struct(F.col("nombre").alias("unidad"), "distance", "complejo")
    best_matches = (
        candidates.join(broadcast_if_small(facilities), "facility")
        .groupBy("place")
        .agg(F.max_by(match, F.struct(-F.col("distance"), "nombre")).alias("match"))
    )
    match_lookup = reusable(
        unmatched.join(best_matches, "place", "left").drop("place"), "matches"
    )
    return salted_join(request_places, match_lookup, "lugar").select(
        "_id", "lugar", "match.*"
    )


def match_places_to_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the facility and complex for requests whose place name has no exact match."""
    source = Source(spark, source_dir)
    return match_places(source.read("peticions"), source.read("unidades"))
