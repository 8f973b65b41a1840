"""Detect and remove documents that contain exact or approximate matches of benchmark items.

The benchmark is sent to the executors in blocks of bounded size, so document text is scanned
without a shuffle. `qgram_search` implements the filtering and alignment that run in each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.buffers import runs
from caseloom.llm.corpus import exclude_doc_ids
from caseloom.llm.qgram_search import GramIndex, Tolerance
from caseloom.sources.scratch import materialize

BLOCK_CHARS = 2_000_000


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching pair of `docs` row and `benchmark` row (`item_id`, `text`).

    Case, punctuation and whitespace are ignored, and `tolerance` sets how much of an item must
    match, and how closely. Returns `doc_id`, `item_id`, `begin` and `end` (code point offsets
    spanning the matches), the `edits` in the best window and the `coverage` of the item's
    windows. The corpus is scanned once per `block_chars` characters of benchmark text.

    Null and empty texts never match on either side. Ids are passed through unchanged, including
    nulls and duplicates.
    """
    doc_texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    id_type = items.schema["item_id"].dataType.simpleString()
    block_matches = (
        _search_block(doc_texts, *block, id_type, tolerance)
        for block in _iter_item_blocks(items, block_chars)
    )
    return reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched and the maximum `coverage` for each row.

    Rows with the same `doc_id` get the same result; rows with a null `doc_id` are never flagged.
    """
    matches_by_doc = find_benchmark_passages(docs, benchmark, tolerance).groupBy(
        "doc_id"
    )
    match_stats = matches_by_doc.agg(
        F.count_distinct("item_id").alias("n"), F.max("coverage").alias("most")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("most").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.coalesce("most", F.lit(0.0)).alias("coverage"),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return exclude_doc_ids(docs, find_benchmark_passages(docs, benchmark, tolerance))


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[tuple[list, list[str]]]:
    """Yield (ids, texts) blocks of at most `block_chars` characters.

    An oversized item gets its own block. At least one block is yielded, even for empty input.
    """
    ids, texts, n_chars = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and n_chars + len(text) > block_chars:
            yield ids, texts
            ids, texts, n_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_chars += len(text)
    yield ids, texts


def _search_block(
    doc_texts: DataFrame,
    item_ids: list,
    item_texts: list[str],
    id_type: str,
    tolerance: Tolerance,
) -> DataFrame:
    item_id_array = pa.array(item_ids).cast(pa.string())
    index = GramIndex(item_texts, tolerance)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in runs(batch["text"]):
                hits = index.search(batch["text"][row_slice].to_pylist())
                doc_ids = batch["doc_id"][row_slice].take(hits.pop("text"))
                matched_item_ids = item_id_array.take(hits.pop("item"))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "item_id": matched_item_ids, **hits}
                )

    schema = (
        f"doc_id {doc_texts.schema['doc_id'].dataType.simpleString()}, item_id string, "
        "begin long, end long, edits long, coverage double"
    )
    matches = doc_texts.mapInArrow(search_partition, schema).withColumn(
        "item_id", F.col("item_id").cast(id_type)
    )
    return materialize(matches, "quotations")
