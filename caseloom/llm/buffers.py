"""Helpers for processing Arrow text batches as flat NumPy arrays in size-limited chunks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Odd 64-bit constant derived from the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES = 256 * 1024
_FOLD = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in map(chr, range(0x10000))
    ],
    dtype=np.uint16,
)


def runs(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of up to 256 KiB, or a single larger text, for CPU cache locality."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from batch_slices(sizes, _BATCH_BYTES)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices covering `sizes`, each totalling at most `limit` or containing a single item."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + limit, "right"
            )
        )
        yield slice(start, start := max(stop, start + 1))


def folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with a space after each text, and the offsets of the texts.

    Letters are lowercased; digits and combining marks are kept. All other characters, and any
    outside the Basic Multilingual Plane, become spaces so that code point offsets are preserved.
    """
    non_null_texts = [text or "" for text in texts]
    code_points = np.frombuffer(
        " ".join([*non_null_texts, ""]).encode("utf-32-le"), np.uint32
    )
    return _FOLD.take(code_points, mode="clip"), sizes_to_offsets(
        [len(text) + 1 for text in non_null_texts]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-parent child counts into each child's parent index and position in that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )
