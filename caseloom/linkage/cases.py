"""Cluster requests that reference the same people."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.nulls import not_null
from caseloom.operators.components import cluster_by_shared_tokens
from caseloom.plans.people import ROLES
from caseloom.sources.collections import Source


def cluster_requests(requests: DataFrame, people: Mapping[str, DataFrame]) -> DataFrame:
    """Cluster requests by shared person IDs; `people` maps each ID array column to its collection.

    IDs with no matching person record do not create links.
    """

    def build_token(ids_col: str, person_col: str) -> Column:
        return F.concat(F.lit(f"{ids_col}:"), person_col).alias("token")

    def extract_tokens(ids_col: str) -> DataFrame:
        pairs = requests.select(
            "_id", F.explode(F.array_distinct(ids_col)).alias("person")
        )
        return pairs.filter(not_null("person")).select(
            "_id", build_token(ids_col, "person")
        )

    tokens = reduce(DataFrame.union, map(extract_tokens, people))
    valid_tokens = reduce(
        DataFrame.union, [df.select(build_token(c, "_id")) for c, df in people.items()]
    )
    return cluster_by_shared_tokens(requests, tokens, valid_tokens=valid_tokens)


def linked_case_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group requests linked directly or transitively by the people they reference."""
    source = Source(spark, source_dir)
    people = {role.id_list: source.read(role.entity.collection) for role in ROLES}
    return cluster_requests(source.read("peticions"), people)
