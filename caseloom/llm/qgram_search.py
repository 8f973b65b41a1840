"""Approximate string matching of many short texts against long ones, within a single task.

By the q-gram lemma, a string within k edits of a window of w characters shares at least
w + 1 - q(k + 1) of the window's q-grams, and these lie on k + 1 adjacent diagonals. Counting hits
in overlapping bands of diagonals therefore finds every match (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006), and only
the bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from caseloom.llm.buffers import (
    HASH_MULTIPLIER,
    SPACE,
    expand_counts,
    folded,
    sizes_to_offsets,
    batch_slices,
)

_HITS_AT_ONCE = 500_000
_ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Tolerance:
    """Match criteria: a `window` of an item with at most `error_rate` edits per character.

    Windows start every `stride` characters, and the last is aligned to the end of the item. Only a
    stride of 1 guarantees the full edit budget for an excerpt at any offset. An item shorter than
    `window` is a single window. Items under `min_chars` never match, as they could occur by chance.
    `q` is the q-gram length; edits are capped so that a match preserves at least one q-gram.
    """

    window: int = 100
    stride: int = 1
    error_rate: float = 0.1
    min_chars: int = 24
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.window
            and 1 <= self.stride <= self.window
        ):
            raise ValueError(
                "Expected 1 <= q <= min_chars <= window and a stride within a window"
            )
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError("The error rate must be at least 0 and below 1 / q")

    def edits(self, length):
        edits_by_rate = np.floor(length * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(edits_by_rate, length // self.q - 1)


class _NormalizedTexts:
    """A concatenated buffer of texts normalized to lowercase words separated by single spaces."""

    def __init__(self, texts: list[str | None]) -> None:
        chars, self.original_offsets = folded(texts)
        keep_mask = chars != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self.origins = np.flatnonzero(keep_mask)
        self.chars = chars[self.origins]
        offsets = np.searchsorted(self.origins, self.original_offsets)
        self.begins = offsets[:-1]
        self.ends = np.maximum(offsets[1:] - 1, offsets[:-1])

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, positions, "right") - 1

    def gram_slots(self, q: int, bits: int) -> np.ndarray:
        """Return a hash of width `bits` for the q-gram at each position."""
        code_points = self.chars.astype(np.uint64)
        hashes = np.zeros(max(len(code_points) - q + 1, 0), np.uint64)
        for shift in range(q):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - bits)).view(np.int64)


class GramIndex:
    """An index of the q-grams and windows of `items`. Hash collisions only add candidates."""

    def __init__(self, items: list[str | None], tolerance: Tolerance) -> None:
        self.tolerance = tolerance
        self.items = _NormalizedTexts(items)
        self.band_step = int(tolerance.edits(tolerance.window)) + 1

        lengths = self.items.ends - self.items.begins
        self.widths = np.minimum(lengths, tolerance.window)
        self.budgets = tolerance.edits(self.widths)
        max_offsets = lengths - self.widths
        is_searchable = lengths >= tolerance.min_chars
        self.window_items, window_indices = expand_counts(
            is_searchable * (1 - -max_offsets // tolerance.stride)
        )
        offsets = np.minimum(
            window_indices * tolerance.stride, max_offsets[self.window_items]
        )
        self.window_begins = self.items.begins[self.window_items] + offsets
        self.window_ends = self.window_begins + self.widths[self.window_items]

        gram_items, offsets = expand_counts(is_searchable * (lengths - tolerance.q + 1))
        item_positions = self.items.begins[gram_items] + offsets
        self.hits_needed = np.zeros(len(self.items.chars), np.int32)
        self.hits_needed[item_positions] = (
            self.widths + 1 - tolerance.q * (self.budgets + 1)
        )[gram_items]
        self.bits = min(len(item_positions).bit_length() + 4, 22)
        slots = self.items.gram_slots(tolerance.q, self.bits)[item_positions]
        self.places = item_positions[np.argsort(slots)].astype(np.int32)
        self.slot_offsets = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype("int32")
        self.occupied = np.diff(self.slot_offsets) > 0

    def search(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Return one entry per matching `text` and `item` pair, both identified by index.

        `begin` and `end` are code point offsets enclosing the matches, accurate to one band width.
        `edits` is the best window's edit distance; `coverage` is the fraction of windows matched.
        """
        haystack = _NormalizedTexts(texts)
        matches = [np.empty((4, 0), np.int64)]
        for regions in self._regions(haystack):
            for start in range(0, regions.shape[1], _ALIGNMENT_BATCH_SIZE):
                batch = regions[:, start : start + _ALIGNMENT_BATCH_SIZE]
                edits = self._align(haystack, *batch)
                within_budget = edits <= self.budgets[self.window_items[batch[1]]]
                matches.append(np.vstack([batch, edits])[:, within_budget])
        return self._summarise(haystack, np.hstack(matches))

    def _regions(self, haystack: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield text, window and lowest-diagonal rows for bands meeting the q-gram lemma bound."""
        slots = haystack.gram_slots(self.tolerance.q, self.bits)
        positions = np.flatnonzero(self.occupied[slots])
        slots = slots[positions]
        starts = self.slot_offsets[slots]
        counts = self.slot_offsets[slots + 1] - starts
        overlap = self.tolerance.window + self.band_step
        for batch in batch_slices(counts, _HITS_AT_ONCE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + overlap),
            )
            hit_indices, posting_offsets = expand_counts(counts[batch])
            item_positions = self.places[starts[batch][hit_indices] + posting_offsets]
            diagonals = positions[batch][hit_indices] - item_positions
            for shift in (0, self.band_step):
                yield self._dense_bands(haystack, item_positions, diagonals, shift)

    def _dense_bands(
        self,
        haystack: _NormalizedTexts,
        item_positions: np.ndarray,
        diagonals: np.ndarray,
        shift: int,
    ) -> np.ndarray:
        """Sort hits by band and item position, then find windows with enough hits in one band."""
        width = 2 * self.band_step
        offset_bits = width.bit_length()
        position_bits = (len(self.hits_needed) + self.tolerance.window).bit_length()
        bands = (diagonals + shift) // width
        band_offsets = diagonals + shift - bands * width
        packed = np.sort(
            (bands << position_bits | item_positions) << offset_bits | band_offsets
        )
        hit_keys = packed >> offset_bits
        item_positions = hit_keys & (1 << position_bits) - 1

        last_hits = np.arange(len(hit_keys)) + self.hits_needed[item_positions] - 1
        spans = hit_keys.take(last_hits, mode="clip") - hit_keys + self.tolerance.q
        dense = np.flatnonzero(
            (last_hits < len(hit_keys)) & (spans <= self.tolerance.window)
        )
        item_positions = item_positions[dense]
        min_diagonals = (hit_keys[dense] >> position_bits) * width - shift
        text_ids = haystack.text_at(
            item_positions + min_diagonals + (packed[dense] & (1 << offset_bits) - 1)
        )
        range_starts = np.searchsorted(self.window_ends, item_positions + spans[dense])
        range_stops = np.searchsorted(self.window_begins, item_positions, "right")

        # Adjacent runs cover mostly the same windows, so start each range where the last one ended.
        continuations = (
            np.flatnonzero((np.diff(min_diagonals) == 0) & (np.diff(text_ids) == 0)) + 1
        )
        range_starts[continuations] = np.maximum(
            range_starts[continuations], range_stops[continuations - 1]
        )
        run_ids, window_offsets = expand_counts(
            np.maximum(range_stops - range_starts, 0)
        )
        return np.vstack(
            [
                text_ids[run_ids],
                range_starts[run_ids] + window_offsets,
                min_diagonals[run_ids],
            ]
        )

    def _align(
        self,
        haystack: _NormalizedTexts,
        text_ids: np.ndarray,
        window_ids: np.ndarray,
        min_diagonals: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's minimum banded edit distance to any substring of its text."""
        width = 2 * self.band_step
        begins = self.window_begins[window_ids]
        lengths = self.window_ends[window_ids] - begins
        offsets = np.arange(lengths.max() + width)[:, None]
        window_chars = self.items.chars.take(begins + offsets, mode="clip")
        positions = begins + min_diagonals + offsets
        in_bounds = (positions >= haystack.begins[text_ids]) & (
            positions < haystack.ends[text_ids]
        )
        text_chars = haystack.chars.take(positions, mode="clip") * in_bounds

        costs = np.zeros(
            (width, len(window_ids)), np.min_scalar_type(self.tolerance.window + width)
        )
        # The length of any insertion run within the band is a sum of these powers of two.
        gap_lengths = [1 << bit for bit in range((width - 1).bit_length())]
        edits = np.zeros(len(window_ids), np.int64)
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + width] != window_chars[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for gap in gap_lengths:
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            is_last_row = lengths == row + 1
            edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits

    def _summarise(
        self, haystack: _NormalizedTexts, matches: np.ndarray
    ) -> dict[str, np.ndarray]:
        text_ids, window_ids, min_diagonals, edits = matches[
            :, np.lexsort(matches[1::-1])
        ]
        item_ids = self.window_items[window_ids]
        is_new_text = np.diff(text_ids, prepend=-1) != 0
        group_starts = np.flatnonzero(
            is_new_text | (np.diff(item_ids, prepend=-1) != 0)
        )
        is_new_window = is_new_text | (np.diff(window_ids, prepend=-1) != 0)

        def to_original_offsets(positions: np.ndarray) -> np.ndarray:
            clipped = np.clip(
                positions, haystack.begins[text_ids], haystack.ends[text_ids] - 1
            )
            return haystack.origins[clipped] - haystack.original_offsets[text_ids]

        begins = to_original_offsets(self.window_begins[window_ids] + min_diagonals)
        ends = (
            to_original_offsets(
                self.window_ends[window_ids] + min_diagonals + 2 * self.band_step
            )
            + 1
        )
        range_starts, range_stops = (
            np.searchsorted(self.window_items, item_ids[group_starts] + n)
            for n in (0, 1)
        )
        return {
            "text": text_ids[group_starts],
            "item": item_ids[group_starts],
            "begin": np.minimum.reduceat(begins, group_starts),
            "end": np.maximum.reduceat(ends, group_starts),
            "edits": np.minimum.reduceat(edits, group_starts),
            "coverage": np.add.reduceat(is_new_window, group_starts)
            / (range_stops - range_starts),
        }
