"""Scoring the words of texts and finding their maximal-scoring stretches, inside a task."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.buffers import HASH_MULTIPLIER, SPACE, folded

# Words and stems are hashed to this many bits, which bounds the size of any lexicon.
TERM_BITS = 24
NO_STEM = -1
_STEM_CHARS = 5
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class TokenizedTexts:
    """The words of some texts, as parallel arrays. A stem is the beginning of a longer word."""

    def __init__(self, texts: list[str | None]) -> None:
        chars, self.text_offsets = folded(texts)
        edges = np.flatnonzero(np.diff(chars != SPACE, prepend=False))
        self.begins = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.per_text = np.diff(np.searchsorted(self.begins, self.text_offsets))
        self.texts = np.repeat(np.arange(len(texts)), self.per_text)

        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(
            chars * np.cumprod(np.full(len(chars), HASH_MULTIPLIER)), out=sums[1:]
        )
        before = sums[self.begins]
        rewind = np.cumprod(np.full(len(chars), _HASH_MULTIPLIER_INVERSE))[self.begins]

        def hashed(ends: np.ndarray, kind: int) -> np.ndarray:
            value = (
                (sums.take(ends, mode="clip") - before) * rewind ^ np.uint64(kind)
            ) * HASH_MULTIPLIER
            return (value >> np.uint64(64 - TERM_BITS)).view(np.int64)

        self.terms = hashed(self.ends, 0)
        stem_ends = self.begins + _STEM_CHARS
        self.stems = np.where(
            self.ends > stem_ends, hashed(stem_ends, 1 << 32), NO_STEM
        )

    def contexts(self, chosen: np.ndarray) -> np.ndarray:
        """One number for the two neighbours that each chosen word has in its text."""
        terms = np.pad(self.terms, 1)
        texts = np.pad(self.texts, 1, constant_values=-1)
        left, right = (
            terms[n] * (texts[n] == self.texts[chosen]) for n in (chosen, chosen + 2)
        )
        return left << TERM_BITS | right


def lookup_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in `known`, or -1."""
    return (
        pc.index_in(values, value_set=pa.array(known, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of hashed words and stems. An unknown word scores as its stem, else `neutral`."""

    terms: np.ndarray
    log_odds: np.ndarray
    neutral: float

    def passages(self, texts: list[str | None]) -> list[dict]:
        """Per text, `n_words` and its maximal `passages`, each with `begin`, `end` and `score`."""
        words = TokenizedTexts(texts)
        entries = lookup_indices(words.terms, self.terms)
        entries = np.where(
            entries < 0, lookup_indices(words.stems, self.terms), entries
        )
        scores = np.append(self.log_odds, self.neutral)[entries]
        found = [
            {"n_words": count, "passages": []} for count in words.per_text.tolist()
        ]

        # The words between two that score are all neutral, so the scan takes them in one step.
        scoring = np.flatnonzero(scores > 0)
        owners, firsts = np.unique(words.texts[scoring], return_index=True)
        for text, hits in zip(owners, np.split(scoring, firsts[1:])):
            steps = np.empty(2 * len(hits) - 1)
            steps[::2], steps[1::2] = scores[hits], (np.diff(hits) - 1) * self.neutral
            origin = words.text_offsets[text]
            found[text]["passages"] = [
                {
                    "begin": words.begins[hits[first // 2]] - origin,
                    "end": words.ends[hits[last // 2]] - origin,
                    "score": score,
                }
                for first, last, score in maximal_segments(steps.tolist())
            ]
        return found


class _Segment(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower: int  # The latest earlier segment that starts from a lower total, or -1.


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """First index, last index and score of every maximal-scoring segment, in linear time.

    Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
    """
    segments: list[_Segment] = []
    total = 0.0
    for last, score in enumerate(scores):
        first, before, total = last, total, total + score
        if score <= 0:
            continue
        lower = len(segments) - 1
        while lower >= 0:
            earlier = segments[lower]
            if earlier.total_before < before:
                if earlier.total_after >= total:
                    break
                first = earlier.first
                before = earlier.total_before
                del segments[lower:]
            lower = earlier.lower
        segments.append(_Segment(first, last, before, total, lower))
    return [(s.first, s.last, s.total_after - s.total_before) for s in segments]
