"""Test the built-in queries and the pipeline on sample, edge-case and empty corpora."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseloom.llm import queries
from caseloom.llm.corpus import is_held_out, read_table
from caseloom.llm.secret_scan import SecretForest, build_dictionary, scan_secrets
from caseloom.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator
from tests.support import (
    get_data_folder,
    frame,
    get_executed_plan,
    collect_sorted_tuples,
)

TABLES = ("documents", "labels", "benchmark", "pages")
NATIVE_QUERIES = [
    queries.deduplicated_lines,
    queries.license_findings,
    queries.rule_verdicts,
    queries.source_mix,
]
PYTHON_QUERIES = [
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.page_texts,
    queries.benchmark_contamination,
]
PYTHON_NODE_PATTERN = "Python|Pandas|InArrow|ExistingRDD"


def copy_corpus(spark, folder, **transforms) -> str:
    for name in TABLES:
        transform = transforms.get(name, lambda df: df)
        df = transform(read_table(spark, get_data_folder("sf0.001"), name))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    transforms = dict.fromkeys(TABLES, lambda df: df.limit(0))
    return copy_corpus(spark, tmp_path_factory.mktemp("empty"), **transforms)


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_QUERIES)
def test_query_returns_one_row_per_input_row_with_scalable_plans(
    spark, written_plans, query
):
    folder = get_data_folder("sf0.001")
    result = query(spark, folder)
    input_df = read_table(
        spark, folder, "pages" if query is queries.page_texts else "documents"
    )
    assert collect_sorted_tuples(result, input_df.columns[0]) == collect_sorted_tuples(
        input_df, input_df.columns[0]
    )
    plans = "\n".join([*written_plans, get_executed_plan(result)])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert query in PYTHON_QUERIES or not re.search(PYTHON_NODE_PATTERN, plans)


def test_secret_scan_is_native_and_handles_empty_corpus(
    spark, written_plans, empty_folder
):
    docs = read_table(spark, empty_folder, "documents")
    result = scan_secrets(docs, SecretForest(("features[0]",), build_dictionary(docs)))
    assert result.isEmpty()
    assert not re.search(
        PYTHON_NODE_PATTERN, "\n".join([*written_plans, get_executed_plan(result)])
    )


@pytest.mark.parametrize(
    "query", [*NATIVE_QUERIES, *PYTHON_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_models_are_accurate_on_held_out_data_without_label_leakage(
    spark, tmp_path, query, label
):
    folder = get_data_folder("sf0.1")
    held_out_df = query(spark, folder).where("held_out")
    by_label = held_out_df.join(read_table(spark, folder, "labels"), "doc_id").groupBy(
        label
    )
    recalls = by_label.agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))
    ).collect()
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)

    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    flipped_folder = copy_corpus(
        spark, tmp_path, labels=lambda df: df.withColumn(label, flipped_label)
    )
    folders = flipped_folder, get_data_folder("sf0.001")
    scores = [
        dict(collect_sorted_tuples(query(spark, folder), "doc_id", "score"))
        for folder in folders
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_each_stage_removes_its_target_document_and_keeps_clean_documents(spark):
    folder = get_data_folder("sf0.01")
    generator = TextGenerator(1)
    benchmark_text = read_table(spark, folder, "benchmark").first().text
    clean_texts = [generator.text(lines=6) for _ in range(30)]
    target_by_stage = {
        # A synthetic insult using words that the sample labels mark as toxic.
        "toxicity": f"{generator.line(12)} You stupid idiot, you pathetic moron.",
        "line_dedup": generator.edited(clean_texts[0], 1),
        "simhash_near_dedup": clean_texts[1].replace("\n", " "),
        "benchmark_decontamination": f"{generator.text()} {benchmark_text} {generator.text()}",
    }
    rows = [
        (n, text, f"s{n % 3}", len(text))
        for n, text in enumerate([*clean_texts, *target_by_stage.values()])
    ]
    docs = frame(spark, "doc_id long, text string, source string, n_chars long", rows)
    for index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        filtered_df = materialize(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        assert collect_sorted_tuples(docs.exceptAll(filtered_df), "doc_id", "text") == [
            (30 + index, target_by_stage[name])
        ]
        docs = filtered_df
    source_counts_df = (
        corpus_pipeline.mix_sources(spark, docs, folder).groupBy("source").count()
    )
    counts = [count for _, count in collect_sorted_tuples(source_counts_df)]
    assert counts[0] < counts[1] < counts[2]


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    colliding_columns = "score size copy label removed_lines fingerprint component_id item_id key".split()

    def add_edge_cases(docs):
        edge_case_rows = [
            {"doc_id": -n - 1, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ]
        df = docs.union(docs.where("doc_id < 9")).union(
            frame(spark, docs.schema, [*edge_case_rows, {}])
        )
        return df.select(*[F.lit(name).alias(name) for name in colliding_columns], "*")

    folder = copy_corpus(spark, tmp_path, documents=add_edge_cases)
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*read_table(spark, folder, "documents").columns, "copy_"]
    assert collect_sorted_tuples(result.select(colliding_columns).distinct()) == [
        tuple(colliding_columns)
    ]
    assert result.count() == result.select("doc_id", "copy_").distinct().count() > 100
    assert result.where(F.col("n_chars") != F.length("text")).isEmpty()
