"""Batch byte-pair encoding (BPE) of words using a prefix trie.

Removing the last token from a string's encoding leaves the encoding of the remaining prefix. Each trie node
therefore only stores its last token, which is computed from the last tokens of its ancestors.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
)

_MAX_CACHED_PAIRS = 600_000


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` over token ids, ordered by rank.

    ``alphabet`` holds the token ids of the 256 byte values, followed by the ids of their end-of-word variants.
    """

    def __init__(
        self, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]], size: int
    ) -> None:
        self._alphabet = np.array(alphabet, np.int32)
        self._size = size
        self._lengths = [0] * size
        for token in alphabet:
            self._lengths[token] = 1
        self._by_pair: dict[int, tuple[int, int]] = {}
        self._origin: dict[int, tuple[int, int]] = {}
        self._grown: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            if self._lengths[merged] or not (
                self._lengths[left] and self._lengths[right]
            ):
                raise ValueError(
                    f"Merge {rank} doesn't make a new token out of two earlier ones"
                )
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
            self._by_pair[left * size + right] = rank, merged
            self._origin[merged] = rank, right

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. The words must be sorted, distinct and non-empty."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        depths, symbols, leaves = self._build_trie(words)
        return _backtrack_tokens(*self._traverse(depths, symbols), leaves)

    def _build_trie(
        self, words: pa.BinaryArray
    ) -> tuple[list[int], list[int], np.ndarray]:
        """Return the depth and symbol of each node in depth-first order, and the leaf node of each word.

        Because the words are sorted, each adds one node per symbol after its common prefix with the previous word.
        """
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        byte_codes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1]).astype(
            np.int16
        )
        byte_codes[offsets[1:] - 1] += 256
        symbols = self._alphabet[byte_codes]
        depths = positions_within_runs(lengths)
        prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
        is_mismatch = (depths >= prev_lengths) | (
            symbols != symbols[np.arange(len(symbols)) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )
        return (
            depths[is_new].tolist(),
            symbols[is_new].tolist(),
            lengths_to_offsets(is_new)[offsets[1:]] - 1,
        )

    def _traverse(
        self, depths: list[int], symbols: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and the ancestor at which that token begins (-1 for the root)."""
        merge_cache = self._grown
        lengths = self._lengths
        vocab_size = self._size
        path = [-1] * (max(depths) + 2)
        pair_base = path.copy()
        tokens, ancestors = [], []
        for node, (depth, token) in enumerate(zip(depths, symbols, strict=True)):
            start, end = depth, depth + 1
            while start:
                merged = merge_cache.get(pair_base[start] + token)
                if merged is None:
                    merged = self._grow(pair_base[start] + token)
                if merged < 0:
                    break
                token, start = merged, end - lengths[merged]
            tokens.append(token)
            ancestors.append(path[start])
            path[end], pair_base[end] = node, token * vocab_size
        return np.array(tokens, np.int32), np.array(ancestors, np.int32)

    def _grow(self, pair_key: int) -> int:
        """Cache and return the result of a token's first merge with the preceding prefix, or -1 if none applies.

        ``pair_key`` encodes the prefix's last token and the token that follows it. As merges are applied, the prefix
        ends in successively longer right-hand parts of that last token. The lowest-ranked merge is selected among
        those that apply before their part is merged with its left neighbour.
        """
        suffix, token = divmod(pair_key, self._size)
        result, rank_limit = -1, math.inf
        while suffix is not None:
            rank, merged = self._by_pair.get(
                suffix * self._size + token, (math.inf, -1)
            )
            if rank < rank_limit:
                result = merged
            rank_limit, suffix = self._origin.get(suffix, (0, None))
        if len(self._grown) >= _MAX_CACHED_PAIRS:
            self._grown.clear()
        self._grown[pair_key] = result
        return result


def _backtrack_tokens(
    tokens: np.ndarray, ancestors: np.ndarray, leaves: np.ndarray
) -> pa.ListArray:
    """Reconstruct each word's tokens by backtracking from its leaf to the root, one token per step."""
    word_indices = np.arange(len(leaves))
    nodes = leaves
    word_indices_by_step, nodes_by_step = [], []
    while len(nodes):
        word_indices_by_step.append(word_indices)
        nodes_by_step.append(nodes)
        has_ancestor = ancestors[nodes] >= 0
        word_indices = word_indices[has_ancestor]
        nodes = ancestors[nodes[has_ancestor]]
    token_word_indices = np.concatenate(word_indices_by_step[::-1])
    ordered_nodes = np.concatenate(nodes_by_step[::-1])[
        np.argsort(token_word_indices, kind="stable")
    ]
    return to_list_array(
        lengths_to_offsets(np.bincount(token_word_indices)), tokens[ordered_nodes]
    )
