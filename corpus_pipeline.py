"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes a session, the previous stage's output, and the corpus folder, from which it reads
labels or the benchmark. Every stage except the last preserves its input columns. See the docstring
of each stage's operator for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm import queries
from caseloom.llm.corpus import unique_column_name, read_table
from caseloom.llm.decontamination import remove_contaminated
from caseloom.llm.expressions import WORD
from caseloom.llm.line_dedup import remove_duplicate_lines
from caseloom.llm.mixing import apply_mix
from caseloom.llm.simhash import remove_near_duplicates
from caseloom.llm.toxicity import remove_toxic
from caseloom.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return remove_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, and any documents left with no words as a result.

    If an `n_chars` column exists, it is recomputed for shortened texts.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    cleaned = remove_duplicate_lines(
        docs, queries.LINE_SIMILARITY, report_as=removed_col
    )
    is_shortened = F.size(removed_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_shortened, length).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.filter(~is_shortened | F.col("text").rlike(WORD)).drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return remove_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the benchmark in `sf_dir`."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering each one's copies in `copy`."""
    return apply_mix(docs, queries.build_mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
