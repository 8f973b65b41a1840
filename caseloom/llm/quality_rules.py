"""Rule-based quality scoring, with votes weighted by accuracies estimated without labels.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation uses agreement
between rules to estimate their class-conditional vote probabilities (Dawid and Skene, 1979).
Documents are classified by their posterior probability of being good, so one failed rule does not
necessarily reject a document. Metrics and scoring use only built-in functions. Fitting needs only
the document count for each vote pattern, of which there are at most 3 ** n_rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.binding import let
from caseloom.llm.expressions import WORD, index_range, text_or_empty, extract_words
from caseloom.sources.scratch import materialize

BAD, ABSTAIN, GOOD = VOTES = (0, 1, 2)
_MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was as be with by are this at from "
    "der die und den von das zu mit ist nicht ein eine auf sich im "
    "de la le et les des en un une du que qui dans pour est "
    "el y los las del se por con para no"
).split()


@dataclass(frozen=True)
class Rule:
    """SQL predicates on `compute_text_metrics` columns. The rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# The thresholds mostly follow Rae et al., "Scaling language models", 2021, appendix A.
RULES = (
    Rule("symbols", "symbols_per_word > 0.1", "symbols_per_word < 0.01"),
    Rule("plain_words", "plain_share < 0.8", "plain_share > 0.9"),
    Rule("stop_words", "stop_share < 0.02 OR stop_share > 0.8", "stop_share > 0.08"),
    Rule("word_length", "mean_word_chars NOT BETWEEN 3 AND 10"),
    Rule("capitals", "capital_share > 0.5"),
    Rule("variety", "variety < 2", "variety > 4"),
    Rule("repeated_words", "repeat_share > 0.3", "repeat_share < 0.1"),
    Rule("repeated_lines", "dup_line_share > 0.3"),
    Rule("sentences", "sentence_line_share < 0.3", "sentence_line_share > 0.8"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: list[list[float]]
    if_bad: list[list[float]]

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log-odds of good and the log-likelihood ratio per rule and vote."""
        rule_probs = zip(self.if_good, self.if_bad)
        weights = [
            [math.log(g / b) for g, b in zip(good, bad)] for good, bad in rule_probs
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def accuracies(self) -> list[float]:
        """Return each rule's probability of being correct when it does not abstain."""
        rule_accuracies = []
        for good, bad in zip(self.if_good, self.if_bad):
            p_correct = self.good_share * good[GOOD] + (1 - self.good_share) * bad[BAD]
            p_incorrect = (
                self.good_share * good[BAD] + (1 - self.good_share) * bad[GOOD]
            )
            rule_accuracies.append(p_correct / (p_correct + p_incorrect))
        return rule_accuracies

    def posterior(self, votes: Column) -> Column:
        prior, weights = self.log_odds()
        logit = sum(
            (F.lit(row)[votes[n]] for n, row in enumerate(weights)), F.lit(prior)
        )
        return 1 / (1 + F.exp(-logit))


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score documents with a label model fitted to the votes of `rules`.

    Returns the `compute_text_metrics` columns, the `probability` of being good, `is_good` (whether
    it is at least `threshold`) and `objections` (the names of the rules that voted bad).

    Each input row yields one output row, regardless of its id. Texts without words get no votes and
    probability 0. Duplicate texts count once during fitting, so they cannot bias the model.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"Give 1 to {_MAX_RULES} rules, which bounds the patterns of votes"
        )
    metrics = materialize(compute_text_metrics(docs), "measures")
    with_votes = metrics.withColumn("votes", F.array(*[rule.vote() for rule in rules]))
    has_words = F.col("n_words") > 0
    pattern_counts = (
        with_votes.filter(has_words)
        .groupBy("votes")
        .agg(F.count_distinct("text_hash"))
        .collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )

    rule_names = F.lit([rule.name for rule in rules])
    probability = F.when(has_words, model.posterior(F.col("votes"))).otherwise(0.0)
    return (
        with_votes.withColumn("probability", probability)
        .withColumn("is_good", F.col("probability") >= threshold)
        .withColumn(
            "objections", F.filter(rule_names, lambda _, n: F.col("votes")[n] == BAD)
        )
        .drop("votes")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, text counts and the ratios used by rules (null for texts without words).

    `word_chars` counts code points in words, `n_symbols` the characters in `#*$%&|<>`,
    `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words
    covered by trigrams that occur more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )

    def count_matching_words(pattern: str) -> Column:
        return F.size(F.filter(words, lambda word: word.rlike(f"\\A{pattern}\\z")))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.regexp_count(
            text, F.lit(r"""(?md)[.!?]["')”»]?[ \t\r]*+$""")
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_plain_words": count_matching_words(
            r"""["(“«]?\p{L}[\p{L}\p{M}'’-]*+[")”»]?[.,;:!?]?[")”»]?"""
        ),
        "n_capital_words": count_matching_words(r"\p{Lu}{2}\P{Ll}*+"),
    }
    with_counts = tokenized.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    return with_counts.withColumns(
        {
            "mean_word_chars": F.try_divide("word_chars", "n_words"),
            "symbols_per_word": F.try_divide("n_symbols", "n_words"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
            "stop_share": F.try_divide("n_stop_words", "n_words"),
            "plain_share": F.try_divide("n_plain_words", "n_words"),
            "capital_share": F.try_divide("n_capital_words", "n_words"),
            "variety": F.try_divide("n_distinct_words", F.sqrt("n_words")),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "sentence_line_share": F.try_divide("n_sentence_lines", "n_lines"),
        }
    )


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """Count word positions covered by repeated n-grams, sorting to make duplicates adjacent."""
    ngram_count = F.greatest(F.size(words) - width + 1, F.lit(0))
    fields = [f"word_{n}" for n in range(width)]
    shifted = [
        F.slice(words, n + 1, ngram_count).alias(field)
        for n, field in enumerate(fields)
    ]

    def count_covered_words(ngrams: Column) -> Column:
        def equals_next(n: Column) -> Column:
            is_equal = F.lit(True)
            for field in reversed(fields):
                is_equal &= ngrams[n][field] == ngrams[n + 1][field]
            return is_equal

        def get_word_positions(n: Column) -> Column:
            return F.array(
                *[ngrams[n + m]["start"] + k for m in (0, 1) for k in range(width)]
            )

        duplicate_indices = F.filter(index_range(ngram_count - 1), equals_next)
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return let(
        F.sort_array(F.arrays_zip(*shifted, index_range(ngram_count).alias("start"))),
        count_covered_words,
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 100
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern.

    Posteriors are initialised by halving the probability for each bad vote. Each class is smoothed
    with a pseudocount of 1% of the corpus plus two, on which the rules mostly vote as intended.
    This prior anchors the meaning of the classes even if the corpus contains only one of them.
    """
    observed = sorted(pattern_counts.items())
    pseudocount = 2 + sum(pattern_counts.values()) / 100

    def estimate_vote_probs(
        class_counts: list[float], vote_prior: tuple[float, ...]
    ) -> list[list[float]]:
        vote_counts = [
            [pseudocount * vote_prior[vote] for vote in VOTES] for _ in range(n_rules)
        ]
        for (votes, _), count in zip(observed, class_counts):
            for rule_counts, vote in zip(vote_counts, votes):
                rule_counts[vote] += count
        return [
            [count / sum(rule_counts) for count in rule_counts]
            for rule_counts in vote_counts
        ]

    posteriors = [0.5 ** votes.count(BAD) for votes, _ in observed]
    for _ in range(max_steps):
        good_counts = [
            count * posterior for (_, count), posterior in zip(observed, posteriors)
        ]
        bad_counts = [
            count - good_count for (_, count), good_count in zip(observed, good_counts)
        ]
        model = LabelModel(
            (sum(good_counts) + pseudocount)
            / (sum(good_counts) + sum(bad_counts) + 2 * pseudocount),
            estimate_vote_probs(good_counts, (0.02, 0.38, 0.6)),
            estimate_vote_probs(bad_counts, (0.4, 0.4, 0.2)),
        )
        prior, weights = model.log_odds()
        logits = (
            prior + sum(row[v] for row, v in zip(weights, votes))
            for votes, _ in observed
        )
        prev_posteriors, posteriors = posteriors, [
            (1 + math.tanh(logit / 2)) / 2 for logit in logits
        ]
        if all(abs(old - new) < 1e-6 for old, new in zip(prev_posteriors, posteriors)):
            break
    return model
