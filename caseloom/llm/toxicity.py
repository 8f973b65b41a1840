"""Detect toxic passages and score documents with a model trained on labelled documents.

Each word is scored by its log-odds of appearing in toxic versus clean text, smoothed with
Dirichlet priors (Monroe, Colaresi and Quinn, "Fightin' words", 2008). A single scan finds all
maximal-scoring passages. In n clean words, the top passage score follows an extreme value
distribution, reaching S with probability 1 - exp(-K n e^-S) (Karlin and Altschul, 1990). This gives
each passage a p-value. A document's evidence is the total excess score of its significant passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.binding import let
from caseloom.llm.buffers import runs
from caseloom.llm.corpus import labelled_sample
from caseloom.llm.segments import (
    NO_STEM,
    TERM_BITS,
    Lexicon,
    TokenizedTexts,
    lookup_indices,
)
from caseloom.sources.scratch import materialize

# Minimum toxic-to-clean frequency ratio for a term to get a positive score.
_MIN_RATIO = 3.0
# Minimum log-likelihood ratio against chance for a term to be significant.
_MIN_SURPRISE = 10.0
# Weight of the Dirichlet prior, as a pseudo-count.
_PRIOR_COUNT = 2.0
# Sentinel term id for the total word count of a class.
_ANY_WORD = 1 << TERM_BITS

_PASSAGE = pa.struct(
    [("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_SCAN = pa.struct([("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE))])
_SCAN_TYPE = (
    "n_words long, passages array<struct<begin: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, ln K of its extreme value distribution, and a logistic model of the evidence."""

    lexicon: Lexicon
    significance: float
    log_k: float
    coefficients: tuple[float, ...] = ()

    def judge(self, text: Column) -> Column:
        """Return a struct of the toxicity `score` (0 to 1) and the significant `passages`."""

        def predict(scan: Column) -> Column:
            logit = sum(
                c * value for c, value in zip(self.coefficients, self.features(scan))
            )
            score = 1 / (1 + F.exp(-logit))
            return F.struct(
                score.alias("score"), self._significant(scan).alias("passages")
            )

        return let(_scan_passages(self.lexicon, text), predict)

    def features(self, scan: Column) -> list[Column]:
        """Return the intercept, log evidence and log word count (zero if there is no evidence)."""
        evidence = F.aggregate(
            self._significant(scan),
            F.lit(0.0),
            lambda acc, p: acc + self._excess(scan, p),
        )
        log_length = F.when(evidence > 0, F.log1p(scan["n_words"])).otherwise(0.0)
        return [F.lit(1.0), F.log1p(evidence), log_length]

    def _excess(self, scan: Column, passage: Column) -> Column:
        """Return the passage score minus the typical top score for clean text of equal length."""
        return passage["score"] - self.log_k - F.log(scan["n_words"])

    def _significant(self, scan: Column) -> Column:
        with_p_values = F.transform(
            scan["passages"],
            lambda p: p.withField("p_value", -F.expm1(-F.exp(-self._excess(scan, p)))),
        )
        return F.filter(with_p_values, lambda p: p["p_value"] <= self.significance)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 200_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train on at most `max_examples` documents labelled 0 or 1 in `labels`, joined on `doc_id`.

    A passage is significant if its p-value is at most `significance`. If either class has no
    examples, the lexicon is empty and the model flags nothing as toxic.
    """
    if not 0 < significance <= 0.5:
        raise ValueError("The significance level must be above 0 and at most 0.5")
    examples = materialize(
        labelled_sample(docs, labels, label_col, max_examples), "examples"
    )
    examples = examples.withColumn("text", F.make_valid_utf8("text"))
    lexicon = _learn_lexicon(examples.select("text", "label"))
    scans = examples.select(
        "doc_id", "label", _scan_passages(lexicon, F.col("text")).alias("scan")
    )
    scans = materialize(
        scans.groupBy("doc_id", "label").agg(F.max("scan").alias("scan")), "scans"
    )

    model = ToxicityModel(
        lexicon, significance, _estimate_log_k(scans.filter(~F.col("label")))
    )
    table = scans.select(
        F.col("label").cast("double"), *model.features(F.col("scan"))
    ).toArrow()
    matrix = np.column_stack([column.to_numpy() for column in table.columns])
    matrix = matrix[np.lexsort(matrix.T)] if len(lexicon.terms) else matrix[:0]
    return replace(
        model, coefficients=_fit_logistic_regression(matrix[:, 1:], matrix[:, 0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `passages` (`begin`, `end` in code points, `score`, `p_value`).

    Each row is scored on its text alone, so null and duplicate ids have no effect. Null and empty
    texts have no passages and get the same baseline score as any other text without passages.
    """
    scored = docs.select("doc_id", model.judge(F.col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    return docs.filter(model.judge(F.col("text"))["score"] < threshold)


def _scan_passages(lexicon: Lexicon, text: Column) -> Column:
    @F.arrow_udf(_SCAN_TYPE)
    def scan_udf(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for chunk in runs(texts)
            for row in lexicon.passages(texts[chunk].to_pylist())
        )
        return pa.array(rows, _SCAN)

    return scan_udf(F.make_valid_utf8(text))


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for chunk in runs(batch["text"]):
            labels = batch["label"][chunk].to_numpy(zero_copy_only=False)
            yield TokenizedTexts(batch["text"][chunk].to_pylist()), labels


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial per-class counts: each term's document frequency and the total word count."""
    for tokens, labels in _iter_labelled_words(batches):
        terms = np.concatenate([tokens.terms, tokens.stems])
        text_indices = np.tile(tokens.texts, 2)
        doc_terms = np.sort((text_indices << TERM_BITS | terms)[terms != NO_STEM])
        doc_terms = doc_terms[np.diff(doc_terms, prepend=-1) != 0]
        for label in (False, True):
            class_terms = doc_terms[labels[doc_terms >> TERM_BITS] == label] % _ANY_WORD
            terms, counts = np.unique(class_terms, return_counts=True)
            yield pa.record_batch(
                {
                    "term": np.append(terms, _ANY_WORD),
                    "label": np.full(len(terms) + 1, label),
                    "n": np.append(counts, tokens.per_text[labels == label].sum()),
                }
            )


def _sum_by_class(value: Column) -> list[Column]:
    is_toxic = F.col("label").cast("int")
    return [
        F.sum(value * is_toxic).alias("toxic"),
        F.sum(value * (1 - is_toxic)).alias("clean"),
    ]


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Select candidate terms by document frequency, then count their distinct contexts.

    Counting contexts stops a heavily duplicated toxic document from inflating the scores of its
    non-toxic words.
    """
    partial_counts = examples.mapInArrow(
        _count_doc_frequencies, "term long, label boolean, n long"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(*_sum_by_class(F.col("n"))), "terms"
    )
    totals = counts.filter(F.col("term") == _ANY_WORD).first()
    if not (totals and totals.toxic and totals.clean):
        return Lexicon(np.empty(0, np.int64), np.empty(0), -1.0)
    meets_ratio = F.col("toxic") >= F.col("clean") * (
        _MIN_RATIO * totals.toxic / totals.clean
    )
    candidates = (
        counts.filter(meets_ratio & (F.col("toxic") > 1))
        .select("term")
        .toArrow()[0]
        .to_numpy()
    )

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, labels in _iter_labelled_words(batches):
            stem_matches = lookup_indices(tokens.stems, candidates) >= 0
            indices = np.flatnonzero(
                stem_matches | (lookup_indices(tokens.terms, candidates) >= 0)
            )
            yield pa.record_batch(
                {
                    "term": tokens.terms[indices],
                    "stem": np.where(stem_matches, tokens.stems, NO_STEM)[indices],
                    "context": tokens.contexts(indices),
                    "label": labels[tokens.texts[indices]],
                }
            )

    contexts = examples.mapInArrow(
        extract_contexts, "term long, stem long, context long, label boolean"
    )
    table = (
        contexts.distinct()
        .groupBy("term")
        .agg(F.max("stem"), *_sum_by_class(F.lit(1)))
        .toArrow()
    )
    columns = [column.to_numpy() for column in table.sort_by("term").columns]
    return _build_smoothed_lexicon(*columns, totals.toxic, totals.clean)


def _build_smoothed_lexicon(
    terms: np.ndarray,
    term_stems: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_toxic_words: int,
    n_clean_words: int,
) -> Lexicon:
    """Build a lexicon of smoothed log-odds.

    A stem's prior is the sample base rate. A word's prior is its stem's rate, if significant.
    """
    base_rate = n_toxic_words / (n_toxic_words + n_clean_words)

    def estimate_rate(n_toxic: np.ndarray, n_clean: np.ndarray, prior) -> np.ndarray:
        total = n_toxic + n_clean
        llr = sum(
            n * np.log(np.maximum(n, 1) / (total * expected))
            for n, expected in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
        )
        smoothed = (n_toxic + _PRIOR_COUNT * prior) / (total + _PRIOR_COUNT)
        return np.where(
            (llr >= _MIN_SURPRISE) | (prior > base_rate), smoothed, base_rate
        )

    stems, stem_idx = np.unique(term_stems, return_inverse=True)
    stem_rates = estimate_rate(
        np.bincount(stem_idx, toxic_counts),
        np.bincount(stem_idx, clean_counts),
        base_rate,
    )
    stem_rates[stems == NO_STEM] = base_rate
    rates = np.concatenate(
        [estimate_rate(toxic_counts, clean_counts, stem_rates[stem_idx]), stem_rates]
    )
    log_odds = np.log(
        rates / np.maximum(1 - rates, 1e-12) * n_clean_words / n_toxic_words
    )

    is_toxic = log_odds >= math.log(_MIN_RATIO)
    is_toxic_word = is_toxic[: len(terms)]
    neutral_in_toxic = (n_toxic_words - toxic_counts[is_toxic_word].sum() + 1) / (
        n_toxic_words + 1
    )
    neutral_in_clean = (n_clean_words - clean_counts[is_toxic_word].sum() + 1) / (
        n_clean_words + 1
    )
    neutral = min(math.log(neutral_in_toxic / neutral_in_clean), -1e-3)
    # A non-toxic word only needs an entry to override a toxic stem.
    keep_mask = is_toxic | np.pad(is_toxic[len(terms) :][stem_idx], (0, len(stems)))
    entries = (
        np.concatenate([terms, stems])[keep_mask],
        np.where(is_toxic, log_odds, neutral)[keep_mask],
    )
    return Lexicon(*entries, neutral)


def _estimate_log_k(clean_scans: DataFrame) -> float:
    """Estimate ln K by calibrating the distribution's tail at the median clean passage score."""
    n_words = clean_scans.agg(F.sum("scan.n_words")).first()[0] or 0
    scores = clean_scans.select(F.explode("scan.passages.score").alias("score"))
    count, median = scores.agg(F.count("*"), F.median(F.round("score", 1))).first()
    return math.log((count / 2 + 1) / (n_words + 1)) + (median or math.log(_MIN_RATIO))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a weak prior that predicts clean when there is no evidence.

    Updates use a fixed bound on the Hessian, so they cannot overshoot on separable data.
    """
    prior = np.array([-3.0, 2.0, 0.0])
    l2_penalty = 0.3
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    )
    weights = prior
    for _ in range(500):
        errors = labels - (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights + inv_hessian @ (
            features.T @ errors - l2_penalty * (weights - prior)
        )
    return tuple(weights.tolist())
