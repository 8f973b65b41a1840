"""Suggest a request's type from the words in its title.

Each word votes for the types it co-occurs with, weighted by the squared fraction of its titles that
have the type, so discriminative words outweigh common ones. These fractions are independent of
corpus size, so rare types remain detectable as the history grows. The model is a table of
word-type weights, computed in one aggregation and never collected to the driver.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import timestamp_literal
from caseloom.functions.text import words
from caseloom.learning.models import TRAIN_UNTIL, report_metric
from caseloom.operators.lookup import look_up
from caseloom.operators.sequences import number_rows
from caseloom.operators.skew import salted_join
from caseloom.session import shuffle_tasks
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

NAME = "tipo_sugerido"
MODEL = "tipo_sugerido_modelo"
# Minimum evidence for a word to vote for a type. The same value is added to the denominator as
# smoothing, which downweights rare words such as people's names.
_MIN_EVIDENCE = _SMOOTHING = 2.0
# Number of types whose votes are packed into one row, and the target number of such rows per task.
_TYPES_PER_BLOCK = 64
_VOTE_BLOCKS_PER_TASK = 100_000


def suggest_types(
    requests: DataFrame,
    types: DataFrame,
    warehouse: Warehouse,
    train_until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Fit and save the model, then return each request's `split` and `suggested_tipo`.

    Titles with no known words fall back to the most frequent type.
    """
    split = (
        F.when(F.col("actual_tipo").isNull(), "unlabelled")
        .when(F.col("fechaIngreso") < timestamp_literal(train_until), "train")
        .otherwise("test")
    )
    title_words = F.sort_array(F.array_distinct(words(F.upper("caratula")))).alias(
        "words"
    )
    titles = look_up(requests, "tipo", types, {"actual_tipo": "_id"})
    titles = materialize(
        titles.select("_id", split.alias("split"), "actual_tipo", title_words), "titles"
    )

    train = titles.filter(F.col("split") == "train")
    actual = F.col("actual_tipo")
    majority_type = F.lit(
        train.agg(F.mode(actual, deterministic=True)).first()[0]
    ).cast("string")
    model = warehouse.table(MODEL).replace(_compute_word_votes(train))
    suggestions = titles.join(_predict_types(titles, model), "_id", "left").select(
        "_id",
        "split",
        actual,
        F.coalesce("tipo", majority_type).alias("suggested_tipo"),
    )
    scored = warehouse.table(NAME).replace(suggestions)
    report_metric(
        warehouse,
        NAME,
        scored.filter(F.col("split") == "test"),
        "accuracy",
        model=F.avg((actual == F.col("suggested_tipo")).cast("int")),
        baseline=F.avg((actual == majority_type).cast("int")),
    )
    return scored


def _compute_word_votes(train: DataFrame) -> DataFrame:
    """Compute the `vote` per (`word`, `tipo`). Duplicate titles add evidence logarithmically.

    Sums use exact decimals so that ties resolve deterministically across tasks.
    """
    title_counts = train.groupBy("words", F.col("actual_tipo").alias("tipo")).count()
    evidence = title_counts.withColumn("word", F.explode("words")).groupBy(
        "word", "tipo"
    )
    evidence = evidence.agg(
        F.sum((1 + F.log("count")).cast("decimal(9,6)")).alias("evidence")
    )
    share = F.col("evidence") / (
        F.sum("evidence").over(Window.partitionBy("word")) + _SMOOTHING
    )
    votes = evidence.withColumn("vote", (share**2).cast("decimal(9,8)"))
    return votes.filter(F.col("evidence") >= _MIN_EVIDENCE).select(
        "word", "tipo", "vote"
    )


def _predict_types(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top-scoring `tipo` for each title with votes, breaking ties by highest ID.

    Common words vote for nearly every type, so one row per (title, type) would cause a large
    fan-out. Votes are summed column-wise instead, and the partition count scales with the input.
    """
    types = materialize(
        number_rows(model.select("tipo").distinct(), ["tipo"], "place"), "types"
    )
    required_partitions = (
        titles.count() * (types.count() // _TYPES_PER_BLOCK + 1) / _VOTE_BLOCKS_PER_TASK
    )
    num_partitions = max(
        shuffle_tasks(titles.sparkSession), math.ceil(required_partitions)
    )
    title_words = titles.repartition(num_partitions, "_id").select(
        "_id", F.explode("words").alias("word")
    )
    # Spark skips the second shuffle if the vote blocks are broadcast, as partitioning is preserved.
    title_votes = salted_join(
        title_words, _build_vote_blocks(model, types), "word"
    ).repartition(num_partitions, "_id")
    packed_scores = [
        F.sum(F.col("votes")[slot]) * _TYPES_PER_BLOCK + slot
        for slot in range(_TYPES_PER_BLOCK)
    ]
    block_maxima = title_votes.groupBy("_id", "ballot").agg(
        F.greatest(*packed_scores).alias("leader")
    )
    slot = F.col("leader") % _TYPES_PER_BLOCK
    score = F.col("leader") - slot
    type_index = F.col("ballot") * _TYPES_PER_BLOCK + slot
    best_index = F.max(F.struct(score.alias("votes"), type_index.alias("place")))[
        "place"
    ]
    predictions = block_maxima.groupBy("_id").agg(best_index.alias("place"))
    return look_up(predictions, "place", types, {"tipo": "tipo"}, "place").select(
        "_id", "tipo"
    )


def _build_vote_blocks(model: DataFrame, types: DataFrame) -> DataFrame:
    """Build an integer `votes` array per `word` and type block (`ballot`); null means no vote."""
    block_id = F.floor(F.col("place") / _TYPES_PER_BLOCK)
    slot = F.col("place") % _TYPES_PER_BLOCK
    vote_entry = F.struct(slot.cast("int"), (F.col("vote") * 10**8).cast("int"))
    blocks = salted_join(model, types, "tipo").groupBy("word", block_id.alias("ballot"))
    blocks = blocks.agg(F.map_from_entries(F.collect_list(vote_entry)).alias("votes"))
    slots = F.sequence(F.lit(0), F.lit(_TYPES_PER_BLOCK - 1))
    votes = F.transform(slots, lambda i: F.try_element_at("votes", i))
    return materialize(blocks.withColumn("votes", votes), "ballots")


def suggest_request_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each request's type from its title, to fill missing types and flag suspect ones."""
    read = Source(spark, source_dir).read
    return suggest_types(
        read("peticions"), read("tipopeticions"), Warehouse.scratch(spark)
    )
