"""Entity resolution for affected-person records, and detection of repeat requests."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import timestamp_literal
from caseloom.functions.nulls import not_null
from caseloom.functions.text import paper_number
from caseloom.operators.components import cluster_by_shared_tokens
from caseloom.operators.overlaps import count_recent_overlaps
from caseloom.operators.skew import reusable, salted_join
from caseloom.sources.collections import Source

# Lowercased placeholder values that staff enter for an unknown name or address.
PLACEHOLDERS = ("", "nn", "nan", "s/n")
_ADDRESS_FIELDS = ("nombre", "apellido", "domicilio.localidad", "domicilio.direccion")
_DAY_MICROS = 24 * 3600 * 10**6


def identity_document_key() -> Column:
    """Build a key from the document's normalized number and type; null if either is missing."""
    document_type = F.col("tipoIdentificacionId")
    number = paper_number(F.col("identificacion"))
    return F.concat(number, F.lit(":"), document_type)


def resolve_identities(people: DataFrame) -> DataFrame:
    """Cluster records linked by the same identity document or the same name and address."""
    key_parts = [F.lower(F.trim(field)) for field in _ADDRESS_FIELDS]
    is_complete = reduce(and_, [~part.isin(*PLACEHOLDERS) for part in key_parts])
    address_key = F.when(is_complete, F.to_json(F.array(*key_parts)))
    tokens = people.select(
        "_id", F.explode(F.array(identity_document_key(), address_key)).alias("token")
    )
    tokens = reusable(tokens.filter(not_null("token")), "tokens")
    return cluster_by_shared_tokens(people, tokens).toDF("_id", "human_id", "records")


def find_repeat_requests(
    requests: DataFrame, people: DataFrame, within_days: int = 365
) -> DataFrame:
    """Find requests that share a type and identity document with a recent earlier request."""
    document_keys = people.select(
        F.col("_id").alias("person"), identity_document_key().alias("paper")
    )
    document_keys = document_keys.filter(not_null("paper"))
    intake_micros = F.timestamp_diff(
        "MICROSECOND", timestamp_literal(date.min), "fechaIngreso"
    )
    request_people = requests.filter(not_null("tipo", "fechaIngreso")).select(
        "_id", intake_micros.alias("at"), "tipo", F.explode("afectadas").alias("person")
    )
    request_keys = salted_join(
        request_people, document_keys, "person", spread_by=["_id"]
    ).select("_id", "at", F.struct("tipo", "paper").alias("key"))
    return count_recent_overlaps(
        request_keys.distinct(), F.lit(within_days * _DAY_MICROS)
    ).select(
        "_id",
        F.col("latest._id").alias("previous_id"),
        F.expr(f"int(at div {_DAY_MICROS} - latest.at div {_DAY_MICROS})").alias(
            "days_since"
        ),
        F.col("sharers").alias("predecessors"),
    )


def resolve_person_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a `human_id` to each affected-person record so reports can count distinct people."""
    return resolve_identities(Source(spark, source_dir).read("personaafectadas"))


def repeat_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find requests that repeat one of the same type for the same person within a year."""
    source = Source(spark, source_dir)
    return find_repeat_requests(
        source.read("peticions"), source.read("personaafectadas")
    )
