"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and its 23 neighbours gives at most six codewords. Two words
within distance 2 have a neighbour in common, so they share one of those codewords (Berkovich
and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_NEARBY = 6
# A fingerprint's three segments, as (bit offset, bit width).
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to six XOR masks that produce nearby codewords, nearest first."""
    bit_masks = 1 << np.arange(_LENGTH)
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(_syndromes(error_patterns))]
    neighbour_corrections = (
        bit_masks
        ^ error_by_syndrome[_syndromes(error_by_syndrome[:, None] ^ bit_masks)]
    )
    table = np.repeat(error_by_syndrome[:, None], _NEARBY, axis=1)
    for row, corrections in zip(table, neighbour_corrections.tolist()):
        alternatives = sorted(set(corrections) - {row[0]})
        row[1 : 1 + len(alternatives)] = alternatives
    return table


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word.

    The nearest codeword comes first, then those of the word's neighbours, padded with the nearest.
    """
    return (words[:, None] ^ _CORRECTIONS[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 33 (key, fingerprint) pairs per fingerprint, as two parallel arrays.

    Fingerprints within Hamming distance 2 share a key, as two differing bits leave one of the
    three segments identical. A key combines that segment's 21 or 22 bits with a codeword index for
    each of the other two. At most one index comes from a neighbour, since each fingerprint needs
    only one bit flip to reach a common value. This gives 45-bit keys, whereas a single index
    would give only 4,096 buckets.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    decoded = [nearby_codewords(segment) for segment in segments]
    columns = []
    for segment_index, segment in enumerate(segments):
        first, second = decoded[:segment_index] + decoded[segment_index + 1 :]
        prefix = (segment[:, None] * len(segments) + segment_index) << 2 * _INDEX_BITS
        columns.append(prefix | first << _INDEX_BITS | second[:, :1])
        columns.append(prefix | first[:, :1] << _INDEX_BITS | second[:, 1:])
    keys = np.sort(np.hstack(columns), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))
