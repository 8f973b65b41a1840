"""Propose duplicate matches for affected people who have no identity number.

Records with identical comparison fields and identity document are collapsed into one profile.
Combinations of name, address and birth year serve as blocking keys, and all profiles in a block are
compared, regardless of its size. Candidate pairs far outnumber profiles, so they are aggregated or
scored on the fly, and only likely matches are materialized.

Records with an identity number provide the training data. They are paired in the same way and
labelled by whether their documents match. A logistic regression learns a weight for each field's
agreement level, and how much to discount matches in large blocks, such as those of common names.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import timestamp_literal
from caseloom.functions.nulls import not_null
from caseloom.functions.text import fold, paper_number
from caseloom.learning.models import TRAIN_UNTIL, report_metric, save_model, load_model
from caseloom.linkage.identities import PLACEHOLDERS, identity_document_key
from caseloom.operators.blocking import (
    as_candidate,
    assign_blocks,
    candidate,
    pairs_within_blocks,
)
from caseloom.operators.skew import salted_join
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

NAME = "posibles_duplicados"

TEXT_FIELDS = {
    "nombre": "nombre",
    "apellido": "apellido",
    "localidad": "domicilio.localidad",
    "direccion": "domicilio.direccion",
    "genero": "infoDemografica.generoId",
    "nacionalidad": "infoDemografica.nacionalidad",
    "ocupacion": "infoDemografica.ocupacion",
}
# No field appears in every blocking key, so one typo or null does not hide a duplicate. The two
# cohorts are staggered birth-year buckets: years up to two apart always share at least one.
BLOCKING_KEYS = (
    ("nombre", "apellido"),
    ("nombre", "apellido", "localidad"),
    ("nombre", "apellido", "cohort"),
    ("nombre", "apellido", "next_cohort"),
    ("nombre", "direccion"),
    ("apellido", "direccion"),
    ("nombre", "localidad", "cohort"),
    ("nombre", "localidad", "next_cohort"),
    ("apellido", "cohort"),
    ("apellido", "next_cohort"),
    ("nombre", "surname_letters"),
)
_COMPARISON_FIELDS = (*TEXT_FIELDS, "nacimiento")
_AGREEMENT_LEVELS = ("same", "near", "different")
# A pair's `crowding` is the number of times this size must double to fit its smallest shared block.
_BLOCK_SIZE_LIMIT = 64


def propose_matches(
    people: DataFrame,
    warehouse: Warehouse,
    min_probability: float = 0.5,
    train_until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Return each `candidate_id` scoring above `min_probability` for people with no ID number.

    `agrees_on` lists the matching fields to support manual review. Reports accuracy on holdout
    candidate pairs and recall over all true holdout pairs.
    """
    records = materialize(_build_profiles(people), "people")
    profiles = records.groupBy("profile", "number", "paper", *_COMPARISON_FIELDS).agg(
        F.min("_id").alias("_id"),
        F.min("created").alias("created"),
        F.count("*").alias("records"),
    )
    is_train = F.coalesce(
        F.col("created") < timestamp_literal(train_until), F.lit(False)
    )
    profiles = (
        _with_blocking_columns(profiles).withColumn("early", is_train).drop("created")
    )
    profiles = materialize(profiles, "profiles")
    block_members = assign_blocks(profiles, BLOCKING_KEYS)
    patterns = materialize(
        _count_labelled_patterns(profiles, block_members), "patterns"
    )
    save_model(warehouse, NAME, _fit_pipeline(patterns))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        scored = load_model(warehouse, NAME).transform(_with_features(pairs))
        return scored.withColumn("probability", vector_to_array("probability")[1])

    is_proposed = F.col("probability") > min_probability
    _report_metrics(
        warehouse,
        score_pairs(patterns),
        is_proposed,
        _count_true_pairs(profiles, ~F.col("early")),
    )

    agrees_on = F.concat_ws(
        ",", *[F.when(F.col(field) == "same", field) for field in _COMPARISON_FIELDS]
    )
    proposal = F.struct("probability", "candidate_id", agrees_on.alias("agrees_on"))
    candidate_number = F.col("candidate_number")
    lacks_number = F.col("number").isNull()
    pairs = _generate_candidate_pairs(
        profiles.filter(lacks_number), block_members.filter(lacks_number), block_members
    )
    proposals = score_pairs(_compare_fields(pairs)).filter(is_proposed)
    proposals = materialize(
        proposals.select("profile", candidate_number, proposal.alias("proposal")),
        "proposals",
    )
    records_without_number = records.filter(lacks_number).select("_id", "profile")
    return (
        salted_join(records_without_number, proposals, "profile")
        .filter(F.col("_id") != F.col("proposal.candidate_id"))
        .groupBy(
            "_id",
            candidate_number,
            F.when(candidate_number.isNull(), F.col("proposal.candidate_id")),
        )
        .agg(F.max("proposal").alias("best"))
        .select(
            "_id",
            "best.candidate_id",
            candidate_number,
            "best.probability",
            "best.agrees_on",
        )
    )


def _count_true_pairs(profiles: DataFrame, is_holdout: Column) -> int:
    """Count (holdout profile, other profile) pairs sharing a document, regardless of blocking."""
    by_document = profiles.filter(not_null("paper")).groupBy("paper")
    counts = by_document.agg(
        (F.count_if(is_holdout) * (F.count("*") - 1)).alias("pairs")
    )
    return counts.agg(F.sum("pairs")).first()[0] or 0


def _count_labelled_patterns(
    profiles: DataFrame, block_members: DataFrame
) -> DataFrame:
    """Count `training` and `held_out` pairs per agreement pattern, for profiles with documents.

    Agreement is symmetric, so each pair is compared once and counted for both profiles.
    """
    labelled_members = block_members.filter(not_null("paper"))
    pairs = _generate_candidate_pairs(
        profiles.filter(not_null("paper")), labelled_members, labelled_members
    )
    pairs = _compare_fields(pairs.filter(F.col("_id") <= candidate("_id")))
    is_self_pair = F.col("_id") == candidate("_id")
    left_in_train = F.col("early").cast("int")
    right_in_train = candidate("early").cast("int")
    return pairs.groupBy("label", "crowding", *_COMPARISON_FIELDS).agg(
        F.sum(
            F.when(is_self_pair, left_in_train).otherwise(
                left_in_train + right_in_train
            )
        ).alias("training"),
        F.sum(
            F.when(is_self_pair, 0).otherwise(2 - left_in_train - right_in_train)
        ).alias("held_out"),
    )


def _report_metrics(
    warehouse: Warehouse, patterns: DataFrame, is_proposed: Column, true_pair_count: int
) -> None:
    """Report accuracy and recall for the model and a baseline that matches on full name."""

    def count_pairs(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("held_out"))), F.lit(0))

    same_name = F.col("nombre").eqNullSafe("same") & F.col("apellido").eqNullSafe(
        "same"
    )
    label = F.col("label") == 1
    predictions = (is_proposed, same_name)
    total = count_pairs(F.lit(True))
    accuracies = [
        F.try_divide(count_pairs(pred == label), total) for pred in predictions
    ]
    report_metric(warehouse, NAME, patterns, "accuracy", *accuracies, rows=total)
    recalls = [
        F.try_divide(count_pairs(pred & label), F.lit(true_pair_count))
        for pred in predictions
    ]
    report_metric(warehouse, f"{NAME}_recall", patterns, "recall", *recalls, rows=total)


def _fit_pipeline(labelled_patterns: DataFrame) -> PipelineModel:
    """Fit on pair counts per agreement pattern, so iteration cost does not grow with the data.

    One dummy example per class keeps the fit well defined when one or both classes are absent.
    Spark's regularization effectively scales with the number of pairs. Non-matches in large blocks
    are excluded from that scaling, as they grow quadratically and would over-regularize the model.
    """
    train_count = F.col("training")
    patterns = labelled_patterns.filter(train_count > 0)
    patterns = patterns.select(
        "label", "crowding", *_COMPARISON_FIELDS, train_count.alias("count")
    )
    dummy_rows = labelled_patterns.sparkSession.range(2, numPartitions=1)
    dummy_rows = dummy_rows.select(F.col("id").alias("label"), F.lit(1).alias("count"))
    train = materialize(
        patterns.unionByName(dummy_rows, allowMissingColumns=True), "patterns"
    )
    is_large_block_negative = (F.col("crowding") > 0) & (F.col("label") == 0)
    included_fraction = F.sum(
        F.when(is_large_block_negative, 0).otherwise(F.col("count"))
    ) / F.sum("count")
    reg_scale = train.agg(included_fraction).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=1e-3 * reg_scale,
        standardization=False,
        tol=1e-3 * reg_scale,
    )
    return Pipeline(stages=[regression]).fit(_with_features(train))


def _with_features(pairs: DataFrame) -> DataFrame:
    flags = [
        F.col(field).eqNullSafe(level)
        for field in _COMPARISON_FIELDS
        for level in _AGREEMENT_LEVELS
    ]
    features = [
        feature.cast("double") for feature in [*flags, F.coalesce("crowding", F.lit(0))]
    ]
    return pairs.withColumn("features", array_to_vector(F.array(*features)))


def _build_profiles(people: DataFrame) -> DataFrame:
    age = F.col("infoDemografica.edad")
    age_years = F.nullif(
        F.regexp_extract(age, r"\A\s*([0-9]{1,3})(?![0-9])", 1), F.lit("")
    ).cast("int")
    normalized = people.select(
        "_id",
        paper_number(F.col("identificacion")).alias("number"),
        identity_document_key().alias("paper"),
        F.col("createdAt").alias("created"),
        (
            F.year("createdAt") - F.when(age.contains("mes"), 0).otherwise(age_years)
        ).alias("nacimiento"),
        *[fold(F.col(path)).alias(name) for name, path in TEXT_FIELDS.items()],
    )
    null_markers = [*PLACEHOLDERS, "nat", "s/d"]
    cleaned = normalized.withColumns(
        {c: F.when(~F.col(c).isin(null_markers), F.col(c)) for c in TEXT_FIELDS}
    )
    return cleaned.withColumn(
        "profile", F.md5(F.to_json(F.struct("number", "paper", *_COMPARISON_FIELDS)))
    )


def _with_blocking_columns(profiles: DataFrame) -> DataFrame:
    birth_year = F.col("nacimiento")
    surname_letters = F.array_distinct(F.split("apellido", ""))
    blocking_cols = {
        "cohort": F.floor(birth_year / 4),
        "next_cohort": F.floor((birth_year + 2) / 4),
        "surname_letters": F.array_join(F.sort_array(surname_letters), ""),
    }
    return profiles.withColumns(blocking_cols)


def _generate_candidate_pairs(
    profiles: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Pair `left` and `right` within blocks, adding self-pairs for multi-record profiles."""
    has_blocking_key = reduce(or_, [not_null(*key) for key in BLOCKING_KEYS])
    self_pairs = profiles.filter((F.col("records") > 1) & has_blocking_key)
    self_pairs = self_pairs.select(
        "*", *map(as_candidate, profiles.columns), F.lit(1).alias("block_size")
    )
    return pairs_within_blocks(left, right, BLOCKING_KEYS).unionByName(self_pairs)


def _compare_fields(pairs: DataFrame) -> DataFrame:
    """Label each comparison field 'same', 'near' or 'different'; null if either side is null."""

    def compare_field(field: str) -> Column:
        left, right = F.col(field), candidate(field)
        if field in TEXT_FIELDS:
            is_same = left == right
            is_near = F.levenshtein(left, right, 2) > 0
        else:
            is_same = F.abs(left - right) <= 1
            is_near = F.abs(left - right) <= 3
        return (
            F.when(is_same, "same")
            .when(is_near, "near")
            .when(~is_same, "different")
            .alias(field)
        )

    return pairs.select(
        "_id",
        "candidate_id",
        "early",
        "candidate_early",
        "profile",
        "number",
        "candidate_number",
        (F.col("paper") == candidate("paper")).cast("double").alias("label"),
        F.ceil(F.log2(F.ceil(F.col("block_size") / _BLOCK_SIZE_LIMIT))).alias(
            "crowding"
        ),
        *map(compare_field, _COMPARISON_FIELDS),
    )


def probable_person_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicates of affected people without an identity number, for staff review."""
    people = Source(spark, source_dir).read("personaafectadas")
    return propose_matches(people, Warehouse.scratch(spark))
