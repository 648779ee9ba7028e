"""Fuzzy matching of words against a lexicon, using Levenshtein automata to traverse a trie."""

import re
import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.arrays import to_python_list

MAX_EDITS = 2
# An automaton's states for each edit distance must fit in a 32-bit mask.
MAX_TERM_LENGTH = 31 - MAX_EDITS

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_MAYBE_OBFUSCATED = "|".join(
    ["[^a-z]", *(3 * letter for letter in string.ascii_lowercase)]
)
_MAX_CACHED_LETTERS = 128


def deobfuscate_word(word: str) -> str:
    """Normalize Unicode variants and leetspeak in a lowercase word, and collapse repeated characters to two.

    All-digit words are not treated as leetspeak.
    """
    if not word.isascii():
        word = unicodedata.normalize("NFKC", word)
    if not (word.isalpha() or word.isdigit()):
        word = word.translate(_LEETSPEAK_TABLE)
    return _REPEATED_CHARS.sub(r"\1\1", word) if _REPEATED_CHARS.search(word) else word


def deobfuscate_words(words: pa.Array) -> list[str]:
    """Apply ``deobfuscate_word`` to an array, prefiltering with a regex because most words aren't obfuscated."""
    normalized = to_python_list(words)
    for index in (
        pc.indices_nonzero(pc.match_substring_regex(words, _MAYBE_OBFUSCATED))
        .to_numpy()
        .tolist()
    ):
        normalized[index] = deobfuscate_word(normalized[index])
    return normalized


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    # Maximum edit distance allowed by any term in this subtree.
    edits: int = 0
    # Bit n is set if a word of length n could match a term in this subtree.
    lengths: int = 0


class LexiconTrie:
    """A trie of terms, each with a limit on edits (insertions, deletions, substitutions, adjacent transpositions)."""

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self._allowed = dict(allowed_edits)
        self._root = _Node()
        for term, edits in allowed_edits.items():
            if not (0 < len(term) <= MAX_TERM_LENGTH and 0 <= edits <= MAX_EDITS):
                raise ValueError(
                    f"A term has 1 to {MAX_TERM_LENGTH} letters and allows up to {MAX_EDITS} edits: {term!r}"
                )
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.edits = max(node.edits, edits)
                node.lengths |= (2 << len(term) + edits) - (
                    1 << max(len(term) - edits, 0)
                )
            node.term = term

    def match(self, words: Sequence[str]) -> Iterator[tuple[int, str, int]]:
        """Yield (word index, term, edit distance) for every match within the term's edit limit.

        Bit ``i`` of a word's state ``e`` is set if its first ``i`` characters are within ``e`` edits of the trie path.
        All automata traverse the trie together, and a word is pruned from a branch once it has no active states.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        max_length = max(map(len, self._allowed), default=0) + MAX_EDITS
        word_indices = np.flatnonzero(lengths <= max_length)
        code_points = (
            np.array([words[i] for i in word_indices], f"U{max_length}")
            .view(np.uint32)
            .reshape(-1, max_length)
            .T.copy()
        )
        accept_masks = np.uint32(1) << lengths[word_indices].astype(np.uint32)

        @lru_cache(_MAX_CACHED_LETTERS)
        def get_char_masks(char: str) -> np.ndarray:
            masks = np.zeros(len(word_indices), np.uint32)
            for position, column in enumerate(code_points, 1):
                masks |= (column == ord(char)).astype(np.uint32) << position
            return masks

        def traverse(
            node: _Node,
            active: np.ndarray,
            states: np.ndarray,
            transpositions: np.ndarray,
        ) -> Iterator:
            accept_bits = accept_masks[active]
            if node.term is not None:
                accepted = states[: self._allowed[node.term] + 1] & accept_bits > 0
                for i in np.flatnonzero(accepted[-1]):
                    yield int(word_indices[active[i]]), node.term, int(
                        accepted[:, i].argmax()
                    )
            valid_bits = accept_bits | accept_bits - 1
            for char, child in node.children.items():
                char_masks = get_char_masks(char)[active]
                prev_states = states[: child.edits + 1]
                next_states = prev_states << 1 & char_masks
                for edits in range(1, child.edits + 1):
                    prev_level = prev_states[edits - 1]
                    next_states[edits] |= (
                        prev_level
                        | (prev_level | next_states[edits - 1]) << 1
                        | transpositions[edits - 1] & char_masks << 1
                    )
                candidates = np.flatnonzero(
                    (next_states[-1] & valid_bits > 0)
                    & (accept_bits & child.lengths > 0)
                )
                if len(candidates):
                    next_transpositions = (
                        prev_states[:-1].take(candidates, axis=1) << 2
                        & char_masks[candidates]
                    )
                    yield from traverse(
                        child,
                        active[candidates],
                        next_states.take(candidates, axis=1),
                        next_transpositions,
                    )

        initial_states = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDITS + 1)], np.uint32
        )
        states = np.repeat(initial_states[:, None], len(word_indices), axis=1)
        yield from traverse(
            self._root, np.arange(len(word_indices)), states, np.zeros_like(states)
        )
        get_char_masks.cache_clear()
