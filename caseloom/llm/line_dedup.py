"""Near-duplicate line removal across a corpus, using an exact similarity join.

The join uses prefix filtering with length and positional filters (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008) and a parity bitmap (Sandes, Teodoro and
Melo, "Bitmap filter", 2017). The filters have no false negatives, and candidate pairs are verified
against their actual word sets. Only built-in functions are used.

A line is dropped as soon as one earlier match is found, so a duplicate cluster is never expanded
into all its pairs: exact duplicates are removed first, and each remaining line probes a few early
postings for each of its keys before being compared with the rest.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.binding import let
from caseloom.llm.corpus import (
    broadcast_if_small,
    materialize_for_join,
    unique_column_name,
)
from caseloom.llm.expressions import index_range
from caseloom.session import with_shuffle_cleanup
from caseloom.sources.scratch import materialize

# Hash bits used to group words for counting, which gives the frequency table a fixed size.
_SLOT_BITS = 18
# A token is a word's frequency level followed by this many bits of its hash.
_HASH_BITS = 25
# Words at or above this level (1,024 lines per slot) are too frequent to be join keys on their own.
_COMMON_LEVEL = 10
# Number of early postings probed per key in each round before the exhaustive comparison.
_PROBE_BUCKET_COUNTS = (1, 16)
# Lines with at least this many words use a 128-bit bitmap. Shorter lines use 64 bits.
_LONG_LINE = 64
# Maximum files per counting task. A task emits a count for most slots regardless of input size.
_FILES_PER_COUNT = 8
# Sets the log2 capacity of the fast map in Spark's two-level hash aggregation.
_FAST_HASH_MAP_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Parquet dictionary encoding and statistics are not worth their cost on high-cardinality hashes.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_LINE_KEY = ["doc_id", "line_no"]
_POSTING_COLUMNS = [*_LINE_KEY, "size", "rest", "parity", "parity_high"]


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, report_as: str | None = None
) -> DataFrame:
    """Remove every line of `text` that matches an earlier line in `docs`.

    Lines are split on line feeds. Two lines match if the Jaccard similarity of their lowercased
    word sets is at least `threshold`. Lines are ordered by `doc_id`, then line number, and an
    earlier line counts even if it is itself removed. `report_as` names an optional output column
    for the zero-based numbers of the removed lines.

    All rows and columns are returned. Blank lines are retained, null text stays null, and text
    with every line removed becomes empty. Rows with a null `doc_id` pass through unchanged. Rows
    sharing a `doc_id` count as one document: a line number retained in one is retained in all.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = with_shuffle_cleanup(
        docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    )
    texts.sparkSession.conf.set(_FAST_HASH_MAP_SETTING, _SLOT_BITS)
    distinct_lines = materialize(
        _distinct_lines(texts), "lines", options=_PLAIN_PARQUET_OPTIONS
    )
    retained = _retained_line_numbers(
        distinct_lines, _find_near_duplicates(texts, distinct_lines, jaccard)
    )

    temp_cols = [
        unique_column_name(docs, name)
        for name in ("_owner", "_kept", "_lines", "_removed")
    ]
    doc_id_col, retained_col, lines_col, removed_col = temp_cols
    retained_lookup = materialize_for_join(
        retained.toDF(doc_id_col, retained_col), "kept-lines"
    )
    rows = docs.join(retained_lookup, F.col("doc_id") == F.col(doc_id_col), "left")
    rows = rows.withColumn(lines_col, F.split("text", "\n"))
    removed = F.when(
        F.col("doc_id").isNotNull(),
        let(F.col(lines_col), lambda lines: _removed_line_numbers(lines, retained_col)),
    )
    rows = rows.withColumn(removed_col, F.coalesce(removed, F.array()))
    deduped_text = F.when(
        F.size(removed_col) > 0,
        let(F.col(lines_col), lambda lines: _join_retained_lines(lines, removed_col)),
    )
    rows = rows.withColumn("text", F.coalesce(deduped_text, "text"))
    if report_as:
        rows = rows.withColumn(report_as, F.col(removed_col))
    return rows.drop(*temp_cols)


def _retained_line_numbers(
    distinct_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Collect the line numbers in `distinct_lines` per `doc_id`, excluding near-duplicates."""
    duplicates = near_duplicates.withColumnRenamed("line_no", "copy_no")
    combined = distinct_lines.select(_LINE_KEY).unionByName(
        duplicates, allowMissingColumns=True
    )
    # A document's lines are spread across partitions, so map-side aggregation would save nothing.
    by_document = combined.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(
        F.array_except(F.collect_list("line_no"), F.collect_list("copy_no"))
    )


def _removed_line_numbers(lines: Column, retained: str) -> Column:
    candidates = F.array_except(
        index_range(F.size(lines)), F.coalesce(retained, F.array())
    )
    return F.filter(candidates, lambda n: _has_word(lines[n]))


def _join_retained_lines(lines: Column, removed: str) -> Column:
    retained = F.array_except(index_range(F.size(lines)), F.col(removed))
    return F.array_join(F.transform(retained, lambda n: lines[n]), "\n")


def _has_word(line: Column) -> Column:
    """Check whether a line is non-blank. Unlike a regex, trimming avoids decoding the line."""
    return F.octet_length(F.ltrim(line, F.lit(" \t\v\f\r"))) > 0


def _distinct_words(line: Column) -> Column:
    """Return distinct lowercased words. A single-character split is much faster than a regex."""
    has_other_whitespace = reduce(or_, [line.contains(char) for char in "\t\v\f\r"])
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, r"[\x09-\x0D]", " ")
    ).otherwise(line)
    return F.array_except(F.split(F.lower(normalized), " "), F.array(F.lit("")))


def _short_hash(word: Column) -> Column:
    return F.shiftrightunsigned(F.hash(word), 32 - _HASH_BITS)


def _hash_slot(word_hash: Column) -> Column:
    return F.shiftright(word_hash, _HASH_BITS - _SLOT_BITS)


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each line, with the `hashes` of its distinct words.

    Words with colliding hashes remain separate elements, so a collision can only add candidates.
    """
    hashes = F.transform(_distinct_words(F.col("line")), _short_hash)
    lines = (
        _lines(texts)
        .filter(_has_word(F.col("line")))
        .select(
            F.xxhash64("line").alias("digest_high"),
            F.hash("line").alias("digest_low"),
            F.struct(*_LINE_KEY, hashes.alias("hashes")).alias("copy"),
        )
    )
    first_occurrences = lines.groupBy("digest_high", "digest_low").agg(
        F.min("copy").alias("first")
    )
    return first_occurrences.select("first.*")


def _slot_frequency_levels(distinct_lines: DataFrame) -> Column:
    """Return an array of frequency levels per hash slot: log2 of how many lines use its words.

    The join is exact under any fixed word order, so slot collisions only cost a little speed.
    """
    spark = distinct_lines.sparkSession
    n_files = len(distinct_lines.inputFiles())
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_files // _FILES_PER_COUNT
    )
    word_hashes = distinct_lines.coalesce(n_partitions).select(
        F.explode("hashes").alias("hash")
    )
    slot_counts = word_hashes.groupBy(_hash_slot(F.col("hash")).alias("slot")).count()
    all_slots = (
        spark.range(1 << _SLOT_BITS).toDF("slot").join(slot_counts, "slot", "left")
    )
    level = F.floor(F.log2(F.coalesce("count", F.lit(1)))).cast("int").alias("level")
    levels_by_slot = F.sort_array(F.collect_list(F.struct("slot", level)))["level"]
    return materialize(
        all_slots.agg(levels_by_slot.alias("levels")), "word-levels"
    ).scalar()


def _rank_tokens(distinct_lines: DataFrame, jaccard: Fraction) -> DataFrame:
    """Return each line's size, bitmap, `tokens` (rarest first) and `rare` prefix token count."""
    one = F.lit(1).cast("long")

    def encode_token(word_hash: Column) -> Column:
        level = F.col("levels")[_hash_slot(word_hash)]
        # Spark only sorts an array without boxing if its elements are non-nullable.
        return F.coalesce(F.shiftleft(level, _HASH_BITS).bitwiseOR(word_hash), F.lit(0))

    def build_parity_bitmap(hashes: Column) -> Column:
        def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
            return bitmap.bitwiseXOR(F.call_function("shiftleft", one, word_hash))

        return F.aggregate(hashes, one - 1, toggle_bit)

    high_hashes = F.filter(
        "hashes", lambda word_hash: word_hash >= 1 << (_HASH_BITS - 1)
    )
    lines = distinct_lines.withColumn(
        "levels", _slot_frequency_levels(distinct_lines)
    ).select(
        *_LINE_KEY,
        F.size("hashes").cast("long").alias("size"),
        build_parity_bitmap(F.col("hashes")).alias("parity"),
        F.when(F.size("hashes") >= _LONG_LINE, build_parity_bitmap(high_hashes))
        .otherwise(0)
        .alias("parity_high"),
        F.sort_array(F.transform("hashes", encode_token)).alias("tokens"),
    )
    prefix = F.slice("tokens", 1, _max_missing_words(F.col("size"), jaccard) + 1)
    bound = _first_common_token(jaccard)
    n_rare = (
        F.array_position(F.sort_array(F.concat(prefix, F.array(bound))), bound).cast(
            "int"
        )
        - 1
    )
    return lines.withColumn("rare", n_rare)


def _lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _max_missing_words(size: Column, jaccard: Fraction) -> Column:
    """Return the maximum number of a line's words that can be absent from a matching line."""
    distance_numerator = jaccard.denominator - jaccard.numerator
    return F.floor(size * distance_numerator / jaccard.denominator).cast("int")


def _first_common_token(jaccard: Fraction) -> Column:
    """Return the cutoff below which tokens are rare. For thresholds up to 0.5, all must be rare."""
    return F.lit(_COMMON_LEVEL << _HASH_BITS if 2 * jaccard > 1 else 2**31 - 1)


def _prefix_key_count(size: Column, jaccard: Fraction) -> Column:
    standard_length = _max_missing_words(size, jaccard) + 1
    extended_length = _max_missing_words(2 * size, jaccard) + 1 - F.col("rare")
    return F.when(F.col("rare") < standard_length, extended_length).otherwise(
        standard_length
    )


def _build_postings(distinct_lines: DataFrame, jaccard: Fraction) -> DataFrame:
    """Build one posting per line and prefix `key`. Matching lines share at least one key.

    A rare word is a join key on its own. A common word would yield ever more candidates as the
    corpus grows, so it is paired with the next word in token order. This is still exact: above a
    threshold of 0.5, matching lines have more shared than unshared words, so two shared words, or
    one and the end of the list, are adjacent in both. Each unshared word shifts the first such
    pair by at most two positions.
    """
    token, size = F.col("token"), F.col("size")
    prefix = F.posexplode(F.slice("tokens", 1, _prefix_key_count(size, jaccard)))
    rows = _rank_tokens(distinct_lines, jaccard).select(
        "*", prefix.alias("position", "token")
    )
    next_token = F.coalesce(F.get("tokens", F.col("position") + 1), F.lit(-1))
    is_rare = token < _first_common_token(jaccard)
    composite_key = F.shiftleft(token.cast("long"), 32) + next_token
    key = F.when(is_rare, token).otherwise(composite_key).alias("key")
    suffix_size = size - F.when(is_rare, F.col("position")).otherwise(F.col("rare"))
    # The join compares each posting many times. Doubles represent these integers exactly and
    # avoid a cast and overflow checks in every comparison.
    rows = rows.withColumns(
        {"size": size.cast("double"), "rest": suffix_size.cast("double")}
    )
    return _as_non_nullable(rows.select(key, *_POSTING_COLUMNS))


def _as_non_nullable(rows: DataFrame) -> DataFrame:
    """Make all columns non-nullable so Spark skips null checks. `rows` must contain no nulls."""
    coalesced = {
        name: F.coalesce(name, F.lit(0).cast(dtype)) for name, dtype in rows.dtypes
    }
    return rows.withColumns(coalesced)


def _find_near_duplicates(
    texts: DataFrame, distinct_lines: DataFrame, jaccard: Fraction
) -> DataFrame:
    """Return the keys of the lines in `distinct_lines` that match an earlier one."""
    postings = _build_postings(distinct_lines, jaccard)
    # The two sides of the self-join differ only by alias, so they reuse one shuffle.
    left = postings.alias("line")
    right = postings.alias("other").hint("merge")
    is_different_line = F.expr(
        "line.doc_id != other.doc_id OR line.line_no != other.line_no"
    )
    join_condition = (
        F.expr("line.key = other.key")
        & _passes_overlap_filters(jaccard)
        & is_different_line
    )
    candidates = materialize(
        left.join(right, join_condition, "semi"),
        "suspects",
        options=_PLAIN_PARQUET_OPTIONS,
    )
    lines = materialize(_lookup_line_texts(candidates, texts), "suspect-lines")

    def as_join_side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select("key", F.struct(*_POSTING_COLUMNS).alias(alias))

    def probe_postings(
        duplicates: DataFrame, rows: DataFrame, n_buckets: int | None = None
    ) -> DataFrame:
        other_postings = as_join_side(rows, "other")
        targets = (
            _earliest_per_bucket(other_postings, n_buckets)
            if n_buckets
            else other_postings
        )
        unmatched = as_join_side(
            rows.join(broadcast_if_small(duplicates), _LINE_KEY, "anti"), "line"
        )
        is_earlier = F.expr(
            "(other.doc_id, other.line_no) < (line.doc_id, line.line_no)"
        )
        matched = _verified(
            unmatched.join(targets, "key").filter(is_earlier), lines, jaccard
        )
        return materialize(duplicates.union(matched).distinct(), "settled-lines")

    duplicates = candidates.select(_LINE_KEY).limit(0)
    for n_buckets in _PROBE_BUCKET_COUNTS:
        duplicates = probe_postings(
            duplicates, _filter_hot_key_candidates(candidates, n_buckets), n_buckets
        )
    return probe_postings(duplicates, candidates)


def _filter_hot_key_candidates(candidates: DataFrame, n_buckets: int) -> DataFrame:
    """Keep candidates whose key has more postings than buckets, where probing a few saves work."""
    if n_buckets == 1:
        return candidates
    hot_keys = (
        candidates.groupBy("key")
        .count()
        .filter(F.col("count") > n_buckets)
        .select("key")
    )
    return candidates.join(
        broadcast_if_small(materialize(hot_keys, "crowded-keys")), "key", "semi"
    )


def _earliest_per_bucket(postings: DataFrame, n_buckets: int) -> DataFrame:
    """Hash each key's postings into `n_buckets` buckets and return the earliest in each."""
    bucket = F.pmod(F.hash("key", "other"), F.lit(n_buckets)).alias("lot")
    return (
        postings.groupBy("key", bucket).agg(F.min("other").alias("other")).drop("lot")
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, jaccard: Fraction
) -> Column:
    """Check whether two sets match, given their `overlap` and the sum of their sizes."""
    return (
        overlap * (jaccard.denominator + jaccard.numerator)
        >= total_size * jaccard.numerator
    )


def _passes_overlap_filters(jaccard: Fraction) -> Column:
    """Check the bitmap, length and positional upper bounds on the overlap of `line` and `other`.

    `rest` counts a line's words starting at the rarest that can be shared, assuming this is the
    first shared key. Each bit that differs between the bitmaps implies an unshared word.
    """
    total_size = F.col("line.size") + F.col("other.size")
    min_size = F.least("line.size", "other.size")
    full_diff, high_diff = (
        F.expr(f"line.{name} ^ other.{name}") for name in ("parity", "parity_high")
    )
    hamming_128 = F.bit_count(full_diff.bitwiseXOR(high_diff)) + F.bit_count(high_diff)

    def can_match(n_unshared: Column) -> Column:
        return _meets_jaccard_threshold(
            (total_size - n_unshared) * 0.5, total_size, jaccard
        )

    length_filter = _meets_jaccard_threshold(min_size, total_size, jaccard)
    positional_filter = _meets_jaccard_threshold(
        F.least("line.rest", "other.rest"), total_size, jaccard
    )
    bitmap_filter = can_match(F.bit_count(full_diff)) & (
        (min_size < _LONG_LINE) | can_match(hamming_128)
    )
    return bitmap_filter & length_filter & positional_filter


def _lookup_line_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `line` text for each key in `lines`, splitting only the documents needed."""
    line_keys = lines.select(_LINE_KEY).distinct()
    line_numbers = line_keys.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("wanted")
    )

    def select_lines(doc_lines: Column) -> Column:
        return F.transform("wanted", lambda n: F.struct(n, F.get(doc_lines, n)))

    rows = texts.join(materialize_for_join(line_numbers, "wanted-lines"), "doc_id")
    selected_lines = F.inline(let(F.split("text", "\n"), select_lines)).alias(
        "line_no", "line"
    )
    return (
        rows.select("doc_id", selected_lines)
        .filter(F.col("line").isNotNull())
        .distinct()
    )


def _verified(meetings: DataFrame, lines: DataFrame, jaccard: Fraction) -> DataFrame:
    """Verify the candidate pairs in `meetings` by exact Jaccard and return matching line keys."""
    key_cols = [f"{side}.{name}" for side in ("line", "other") for name in _LINE_KEY]
    other_key_cols = [f"other_{name}" for name in _LINE_KEY]
    pairs = (
        meetings.filter(_passes_overlap_filters(jaccard))
        .select(key_cols)
        .toDF(*_LINE_KEY, *other_key_cols)
        .distinct()
    )

    def is_match(left: Column, right: Column) -> Column:
        total_size = F.size(left).cast("long") + F.size(right)
        return _meets_jaccard_threshold(
            F.size(F.array_intersect(left, right)).cast("long"), total_size, jaccard
        )

    def with_text(rows: DataFrame, side: str, join_keys: list[str]) -> DataFrame:
        join_condition = [
            F.col(f"pair.{name}") == F.col(f"{side}.{key}")
            for name, key in zip(join_keys, _LINE_KEY)
        ]
        return rows.join(lines.alias(side), join_condition)

    text_pairs = with_text(
        with_text(pairs.alias("pair"), "theirs", other_key_cols), "ours", _LINE_KEY
    )
    word_sets = F.array(
        *[_distinct_words(F.col(name)) for name in ("ours.line", "theirs.line")]
    )
    matched = text_pairs.filter(let(word_sets, lambda pair: is_match(pair[0], pair[1])))
    return matched.select([f"pair.{name}" for name in _LINE_KEY])
