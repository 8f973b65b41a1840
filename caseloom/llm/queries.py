"""Queries that run each operator with production parameters on a full corpus table.

The corpus directory contains Parquet tables: `documents` (doc_id, text, source), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.corpus import is_held_out, read_table
from caseloom.llm.decontamination import flag_contaminated
from caseloom.llm.licenses import scan_licenses
from caseloom.llm.line_dedup import remove_duplicate_lines
from caseloom.llm.mixing import plan_mix, assign_cyclic_weights
from caseloom.llm.quality_classifier import score_quality, train_quality_classifier
from caseloom.llm.quality_rules import score_by_rules
from caseloom.llm.simhash import near_duplicate_groups
from caseloom.llm.site_templates import extract_main_text
from caseloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

LINE_SIMILARITY = 0.8
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    deduped = remove_duplicate_lines(docs, LINE_SIMILARITY, report_as="removed_lines")
    return deduped.withColumn("n_removed", F.size("removed_lines").cast("long"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, corpus_dir, "documents")
    return _with_prediction(
        score_toxicity(docs, train_toxicity_model(spark, corpus_dir)), TOXIC_FROM
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by license notice."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate the weighted quality rules. Very short or repetitive documents always fail."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return score_by_rules(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("is_good")).alias("kept"),
        "probability",
        F.array_join("objections", ",").alias("objections"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from the byte-level classifier."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_quality_classifier(docs, _read_training_labels(spark, corpus_dir))
    return _with_prediction(score_quality(docs, model), GOOD_FROM)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return build_mix_plan(read_table(spark, corpus_dir, "documents"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text."""
    docs = read_table(spark, corpus_dir, "documents")
    return flag_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    docs = read_table(spark, corpus_dir, "documents")
    return train_toxicity(docs, _read_training_labels(spark, corpus_dir))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def _read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    other_cols = [name for name in scored.columns if name not in ("doc_id", "score")]
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *other_cols
    )
