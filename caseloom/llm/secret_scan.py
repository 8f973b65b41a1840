"""Detect credentials in text with a high-recall regex followed by a random forest classifier.

The regex also matches long words, checksums, identifiers and placeholders. A random forest trained
on labelled findings filters out these false positives using features of the value and its
context (Saha et al., "Secrets in source code: reducing false positives using machine
learning", 2020). The forest is compiled to SQL, so scanning uses built-in functions only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.functions.binding import let
from caseloom.llm.expressions import index_range, text_or_empty, extract_words
from caseloom.sources.scratch import materialize

# A value of 8+ characters after `=` or `:`, or any run of 16+ Base64-style characters.
_CANDIDATE = (
    r"""(?<![\w+/-])(?:(?=[^\s"',;<>()]{8})(?<=[=:] ?["']?)(?!//)[^\s"',;<>()]++"""
    r"""|[\w+/-]{16,}+(?:={1,2}+(?![\w"']))?)"""
)
_CONTEXT_CHARS = 40
# Gaps alternate with candidates of 8+ characters, so this many pieces cover the context window.
_CONTEXT_PIECES = 2 * math.ceil(_CONTEXT_CHARS / 8)
_GRAMS = "(?=([a-z]{4}))"

# Keywords that precede a credential, keywords that precede a non-secret, and placeholder markers.
_SECRET_WORDS = "token|secret|passw|pwd|key|auth|bearer|credential"
_HARMLESS_WORDS = r"commit|sha\d|md5|hash|checksum|digest|uuid|etag|version|(\b|_)id\b"
_PLACEHOLDERS = r"example|sample|dummy|placeholder|changeme|your[_-]|xxxx|\$\{|\{\{"
# Path patterns for files that usually contain dummy values, and for real configuration files.
_SAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|readme|\.lock"
_SETTINGS_PATHS = r"\.env|config|setting|credential|secret|deploy"


@dataclass(frozen=True)
class SecretForest:
    """One SQL expression per tree over the `features` array, plus the 4-gram dictionary used."""

    trees: tuple[str, ...]
    dictionary: DataFrame


def build_dictionary(
    docs: DataFrame, min_share: float = 1e-6, min_count: int = 3
) -> DataFrame:
    """Return the distinct letter 4-grams (`gram`) of the corpus's common words, at most 26^4 rows.

    A word is common if it has at least `min_count` occurrences and `min_share` of the total count.
    """
    words = extract_words(text_or_empty(), r"(?<!\w)[A-Za-z][a-z]{3,}+(?!\w)")
    counts = docs.select(F.explode(words).alias("word")).groupBy(
        F.lower("word").alias("word")
    )
    counts = materialize(counts.count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common_words = counts.filter(F.col("count") >= max(min_count, min_share * total))
    ngrams = F.explode(F.regexp_extract_all("word", F.lit(_GRAMS), 1)).alias("gram")
    return materialize(common_words.select(ngrams).distinct(), "dictionary")


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract candidate credentials, in the schema used for labelling findings.

    Returns `doc_id`, `start` (zero-based code point offset), `value`, the context `before` and
    `after` it, and `path`, which is read from `path_col` if provided.
    """
    text = text_or_empty()

    def build_candidates(pieces: Column) -> Column:
        def concat_range(begin: Column, end: Column) -> Column:
            begin = F.greatest(begin, F.lit(0))
            return F.array_join(F.slice(pieces, begin + 1, end - begin), "")

        def build_candidate(n: Column) -> Column:
            idx, width = 2 * n + 1, F.lit(_CONTEXT_CHARS)
            return F.struct(
                n.alias("n"),
                (F.length(pieces[idx - 1]) + F.length(pieces[idx])).alias("advance"),
                pieces[idx].alias("value"),
                F.right(concat_range(idx - _CONTEXT_PIECES, idx), width).alias(
                    "before"
                ),
                F.left(concat_range(idx + 1, idx + 1 + _CONTEXT_PIECES), width).alias(
                    "after"
                ),
            )

        return F.transform(
            index_range((F.size(pieces) / 2).cast("int") - 1), build_candidate
        )

    # Split up front: extracting context by offset would rescan the text for each candidate.
    gaps = F.split(text, _CANDIDATE)
    values = extract_words(text, _CANDIDATE)
    interleaved = F.flatten(
        F.zip_with(gaps, values, lambda gap, value: F.array(gap, value))
    )
    path = (F.col(path_col) if path_col else F.lit(None)).cast("string").alias("path")
    rows = docs.select("doc_id", "text", path, F.xxhash64("text").alias("text_hash"))
    candidates = rows.select("*", F.inline(let(interleaved, build_candidates))).drop(
        "text"
    )
    doc_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("n")
    start = (F.sum("advance").over(doc_window) - F.length("value")).alias("start")
    return candidates.distinct().select(
        "doc_id", start, "value", "before", "after", "path"
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 20,
    max_depth: int = 7,
    seed: int = 0,
) -> SecretForest:
    """Train on at most `max_examples` distinct findings labelled with a boolean `is_secret`.

    Findings need `value`, `before`, `after` and `path`, as returned by `find_candidates`. Rows
    with a null label or value are dropped. If none remain, the model flags every candidate.
    """
    fields = ["value", "before", "after", "path", "is_secret"]
    examples = findings.select(fields).dropna(subset=["value", "is_secret"]).distinct()
    examples = materialize(
        examples.orderBy(F.xxhash64(*fields)).limit(max_examples), "findings"
    )
    if examples.isEmpty():
        return SecretForest(("1D",), dictionary)
    # Sort the bounded sample in a single partition so training is deterministic across clusters.
    train_df = (
        _with_features(examples, dictionary).repartition(1).sortWithinPartitions(fields)
    )
    train_df = materialize(
        train_df.select("features", "is_secret"), "finding-features"
    ).coalesce(1)
    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    vectors = array_to_vector(F.col("features")).alias("features")
    forest = estimator.fit(
        train_df.select(vectors, F.col("is_secret").cast("double").alias("label"))
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(tuple(map(_tree_as_sql, tree_dumps)), dictionary)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of `find_candidates` with `probability` (the fraction of trees that classify
    the value as a credential) and `is_secret` (whether it is at least `threshold`).

    Null and empty texts yield no candidates, and a null path matches no path feature. Findings
    from duplicate rows are deduplicated. Ids are only passed through, so they may be null.
    """
    candidates = materialize(find_candidates(docs, path_col), "candidates")
    votes = F.array(*map(F.expr, forest.trees))
    probability = F.aggregate(votes, F.lit(0.0), lambda acc, vote: acc + vote) / len(
        forest.trees
    )
    scored = _with_features(candidates, forest.dictionary).withColumn(
        "probability", probability
    )
    is_secret = (F.col("probability") >= threshold).alias("is_secret")
    return scored.select(*candidates.columns, "probability", is_secret)


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `features`: length, character transitions, dictionary coverage, path and context."""
    value, length = F.col("value"), F.length("value")
    keyed = candidates.withColumn("value_hash", F.xxhash64(value))
    ngrams = F.explode(F.regexp_extract_all(F.lower(value), F.lit(_GRAMS), 1)).alias(
        "gram"
    )
    coverage = (
        keyed.select("value_hash", "value")
        .distinct()
        .select("value_hash", ngrams)
        .join(F.broadcast(dictionary), "gram", "semi")
        .groupBy("value_hash")
        .agg(F.count("*").alias("known_grams"))
    )

    def matches_per_char(pattern: str) -> Column:
        return F.try_divide(F.regexp_count(value, F.lit(pattern)), length)

    def contains_pattern(column: str, pattern: str) -> Column:
        return F.lower(column).rlike(pattern)

    features = [
        length,
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        matches_per_char("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        matches_per_char("[a-z](?=[A-Z])"),
        matches_per_char(r"(.)(?=\1)"),
        matches_per_char("[0-9]"),
        matches_per_char("[_./-]"),
        F.col("known_grams") / F.greatest(length - 3, F.lit(1)),
        contains_pattern("value", _PLACEHOLDERS),
        contains_pattern("path", _SAMPLE_PATHS),
        contains_pattern("path", _SETTINGS_PATHS),
        contains_pattern("before", rf"({_SECRET_WORDS})\w*\W*$"),
        contains_pattern("before", rf"({_HARMLESS_WORDS})\w*\W*$"),
        contains_pattern("before", r"""[=:] ?["']?$"""),
        contains_pattern("after", rf"^\W*({_PLACEHOLDERS})"),
    ]
    numeric_features = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    # Materialized counts get their own shuffle before the join, so Spark can split skewed keys.
    joined = keyed.join(materialize(coverage, "coverage"), "value_hash", "left")
    return joined.withColumn("features", F.array(*numeric_features))


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's debug string to nested SQL `if` calls."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_as_sql(lines)
    next(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {_tree_as_sql(lines)})"
