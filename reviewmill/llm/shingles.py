"""Word shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reviewmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    positions_within_runs,
    sorted_unique,
)
from reviewmill.llm.words import DictionaryEncodedWords, split_lowered

# Sized so that the matrix of all shifts for one batch fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


def hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are consistent across tasks."""
    words = split_lowered(texts)
    word_hashes = words.hashes()
    combined = np.uint64(0)
    for codes in _shingle_columns(words, shingle_size):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + word_hashes[codes]
    return _group_shingles_by_text(hash_rows([combined]), words, shingle_size)


def numbered_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as dense, collision-free ids, comparable only within this call."""
    words = split_lowered(texts)
    shingle_ids = np.int64(0)
    for codes in _shingle_columns(words, shingle_size):
        prefix_keys = shingle_ids * np.int64(len(words.distinct) + 1) + codes
        shingle_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    return _group_shingles_by_text(shingle_ids, words, shingle_size)


def circulant_minhash(shingles: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a signature whose element ``k`` is the minimum of ``pi(sigma(x) - k mod 2**32)`` over the set.

    Both permutations of the 32-bit integers are built from odd multipliers and xor-shifts. Sigma removes any
    structure in the set; circular shifts of pi replace ``num_hashes`` independent permutations.
    """
    positions = shingles.astype(np.uint32)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        positions = (positions ^ positions >> shift) * np.uint32(multiplier)
    # The first step of pi is a multiplication, applied here to positions and shifts before the subtraction.
    pi_multiplier = np.uint32(0x7FEB352D)
    positions = positions * pi_multiplier
    shifts = np.arange(1, num_hashes + 1, dtype=np.uint32)[:, None] * pi_multiplier
    signature = np.full(num_hashes, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        permuted = positions[start : start + _SHINGLE_BATCH_SIZE] - shifts
        permuted ^= permuted >> 15
        permuted *= np.uint32(0x846CA68B)
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _shingle_counts(words: DictionaryEncodedWords, shingle_size: int) -> np.ndarray:
    """Count the shingles per text. A text shorter than one shingle yields one, or zero if it has no words."""
    return np.maximum(words.lengths - shingle_size + 1, np.sign(words.lengths))


def _shingle_columns(
    words: DictionaryEncodedWords, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield one array of word codes per position within a shingle. Short texts are padded with the empty word."""
    padded = np.insert(
        words.codes, np.repeat(words.offsets[1:], shingle_size - 1), len(words.distinct)
    )
    counts = _shingle_counts(words, shingle_size)
    starts = np.repeat(
        lengths_to_offsets(words.lengths + shingle_size - 1)[:-1], counts
    ) + positions_within_runs(counts)
    return (padded[position:][starts] for position in range(shingle_size))


def _group_shingles_by_text(
    shingles: np.ndarray, words: DictionaryEncodedWords, shingle_size: int
) -> list[np.ndarray]:
    return [
        sorted_unique(group)
        for group in np.split(
            shingles, np.cumsum(_shingle_counts(words, shingle_size))
        )[:-1]
    ]
