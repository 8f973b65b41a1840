"""Find recurring topics in progress notes.

A sentence usually covers one topic, so k-means is trained on L2-normalized TF-IDF sentence vectors.
Sentences are deduplicated first so that frequently pasted notes do not dominate the clusters. Each
full note is then assigned to its nearest topic. Feature hashing avoids a vocabulary size limit, and
topics are labelled afterwards with the top terms of their assigned sentences.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import month_of
from caseloom.functions.text import MISSING_MARKERS, words
from caseloom.learning.models import save_model
from caseloom.operators.lookup import look_up
from caseloom.operators.skew import salted_join
from caseloom.sources.collections import Source
from caseloom.sources.scratch import materialize
from caseloom.sources.tables import Warehouse

NAME = "temas_avances"
_SENTENCE_END = r"[.!?]\s"
_NUM_HASH_FEATURES = 2**16
_MIN_DOC_FREQ = 2
_NUM_TOP_TERMS = 4


def assign_topics(
    notes: DataFrame, warehouse: Warehouse, topics: int = 16, seed: int = 1
) -> DataFrame:
    """Fit and save a model on distinct (`note`, `descripcion`) rows; assign `topic` and `terms`.

    Both columns are null for a note that shares no terms with any other note.
    """
    sentences = notes.select(
        F.explode(F.split("descripcion", _SENTENCE_END)).alias("text")
    )
    term_sets = sentences.distinct().select(
        F.sort_array(_extract_terms(F.col("text"))).alias("words")
    )
    term_sets = materialize(term_sets.distinct(), "wordings")
    has_weight = F.exists(F.unwrap_udt("weights")["values"], lambda weight: weight > 0)
    tfidf_model = None if term_sets.isEmpty() else _fit_term_weights(term_sets)
    if (
        tfidf_model is None
        or tfidf_model.transform(term_sets).filter(has_weight).isEmpty()
    ):
        null_cols = {
            "topic": F.lit(None).cast("int"),
            "terms": F.lit(None).cast("string"),
        }
        return notes.select("note").withColumns(null_cols)

    train = tfidf_model.transform(term_sets).filter(has_weight)
    kmeans_model = KMeans(k=topics, seed=seed, predictionCol="topic", tol=0.02).fit(
        train
    )
    model = PipelineModel([*tfidf_model.stages, kmeans_model])
    save_model(warehouse, NAME, model)

    topic_labels = warehouse.table(f"{NAME}_nombres").replace(
        _top_terms_per_topic(kmeans_model.transform(train))
    )
    assigned = model.transform(
        notes.select("note", _extract_terms(F.col("descripcion")).alias("words"))
    )
    assigned = assigned.select(
        "note", F.when(has_weight, F.col("topic")).alias("topic")
    )
    return look_up(assigned, "topic", topic_labels, {"terms": "terms"}, "topic")


def track_topics(
    entries: DataFrame, requests: DataFrame, warehouse: Warehouse, topics: int = 16
) -> DataFrame:
    """Count notes by request area, month and topic, with each topic's share per area and month."""
    notes = entries.filter(F.col("descripcion").rlike(r"\S"))
    notes = notes.withColumn("note", F.unhex(F.md5("descripcion")))
    distinct_notes = notes.select("note", "descripcion").distinct()
    note_topics = materialize(
        assign_topics(distinct_notes, warehouse, topics), "themes"
    )

    dated_notes = notes.select(
        "_id", "note", "peticion", month_of("fecha").alias("month_start")
    )
    grouped = salted_join(dated_notes, note_topics, "note").groupBy(
        "peticion", "month_start", "topic", "terms"
    )
    with_area = look_up(grouped.count(), "peticion", requests, {"area_id": "area"})
    counts = with_area.groupBy("area_id", "month_start", "topic", "terms")
    counts = counts.agg(F.sum("count").alias("notes"))
    area_month_window = Window.partitionBy("area_id", "month_start")
    return counts.withColumn(
        "share", F.col("notes") / F.sum("notes").over(area_month_window)
    )


def _extract_terms(text: Column) -> Column:
    """Extract distinct words, excluding Spanish stop words and missing-value markers."""
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("spanish"), *MISSING_MARKERS]
    )
    unaccented = (
        unicodedata.normalize("NFD", stop_words.lower())
        .encode("ascii", "ignore")
        .decode()
    )
    return F.filter(
        F.array_distinct(words(text)), lambda word: ~word.isin(unaccented.split())
    )


def _top_terms_per_topic(sentences: DataFrame) -> DataFrame:
    """Return each topic's most frequent `terms`, downweighting those common in other topics."""
    term_counts = (
        sentences.withColumn("term", F.explode("words"))
        .groupBy("topic", "term")
        .count()
    )
    weight = F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    )
    ranked = term_counts.withColumn("weight", weight).withColumn("place", rank)
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    top_terms = ranked.filter(F.col("place") <= _NUM_TOP_TERMS).groupBy("topic")
    return top_terms.agg(F.array_join(sorted_terms, ", ").alias("terms"))


def _fit_term_weights(term_sets: DataFrame) -> PipelineModel:
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=_MIN_DOC_FREQ),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(term_sets)


def progress_note_topics(
    spark: SparkSession, source_dir: str, topics: int = 16
) -> DataFrame:
    """Track recurring topics in progress notes by request area and month."""
    read = Source(spark, source_dir).read
    return track_topics(
        read("avances"), read("peticions"), Warehouse.scratch(spark), topics
    )
