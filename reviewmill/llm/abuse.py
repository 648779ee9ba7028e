"""Detect abusive terms in a batch of texts and weight each match by its context."""

import string
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reviewmill.llm.arrays import to_python_list, runs
from reviewmill.llm.lexicon import LexiconTrie, deobfuscate_words
from reviewmill.llm.words import split_words

WORD = r"[\p{L}\p{M}\p{N}@$]+(?:\*\p{L}+)?"

_WORD = regex.compile(WORD)
_WORD_OR_BREAK = regex.compile(WORD + r"|\n")
_WINDOW_CHARACTERS, _WINDOW_WORDS = 160, 5
_MAX_CACHE_BYTES = 2 << 20
# Punctuation to strip from the start and end of a word.
_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "")

# English, German, French and Spanish markers of reported speech, negation and second-person address.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called calling quote quoted quoting word words term slur insult reported
    sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término""".split()
)
_NEGATION_WORDS = frozenset(
    "not never no isn aren wasn weren nicht kein keine pas jamais nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u ur du dich dein bist tu toi vous tú eres usted".split()
)

# Term weight multipliers for each context type.
_QUOTED = 0.1
_REPORTED = 0.25
_DENIED = 0.25
_ADDRESSED = 1.5

# Match an unclosed opening quote before the term and a closing quote after it.
_OPEN_QUOTE = regex.compile(
    r"""(?r)(?:(?<!\w)["'‘](?!\s)|[“„«])(?:[^"'‘’“”„«»]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = regex.compile(r"""(?<!\s)["'’“](?!\w)|[”»]""")
_SENTENCE_END = regex.compile(r"[.!?;]\s")


class Hit(NamedTuple):
    term: str
    start: int
    end: int
    edits: int
    weight: float
    context: float


@dataclass(frozen=True)
class Lexicon:
    """Per-term weights indexed by edit distance, plus an allowlist (``ordinary``) of words that never match."""

    weights: Mapping[str, Sequence[float]]
    ordinary: Set[str] = frozenset()
    identity: uuid.UUID = field(
        default_factory=uuid.uuid4, init=False, compare=False, repr=False
    )

    def find(self, texts: pa.Array) -> list[list[Hit]]:
        """Return the hits for each text.

        The automata run once per distinct word, and only chunks that contain a match are rescanned.
        """
        chunks = split_words(texts)
        normalized = pc.ascii_lower(
            pc.ascii_trim(chunks.distinct, _PUNCTUATION)
        ).dictionary_encode()
        has_match, match_by_word = self._screen(normalized.dictionary)
        matched_indices = np.flatnonzero(
            has_match[normalized.indices.to_numpy()][chunks.codes]
        )
        matched_chunks = to_python_list(
            chunks.distinct.take(chunks.codes[matched_indices])
        )

        hits = [[] for _ in range(len(texts))]
        for row, row_slice in runs(
            np.searchsorted(chunks.offsets, matched_indices, side="right") - 1
        ):
            text = texts[row].as_py()
            for word in _find_words_in_chunks(text, matched_chunks[row_slice]):
                if match := match_by_word.get(word[0].lower()):
                    edits, weight, term = match
                    hits[row].append(
                        Hit(
                            term,
                            *word.span(),
                            edits,
                            weight,
                            compute_context_weight(text, *word.span()),
                        )
                    )
        return hits

    def _screen(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, dict[str, tuple[int, float, str]]]:
        """Return a mask of the chunks that contain a term, and the best match for each matching word.

        Chunks must be distinct and contain no whitespace.
        """
        unmatched_cache = _get_unmatched_chunk_cache(self.identity)
        is_cached = pc.is_in(chunks, pa.chunked_array(unmatched_cache, chunks.type))
        uncached_indices = np.flatnonzero(~is_cached.to_numpy(zero_copy_only=False))
        words, chunk_indices = _extract_lowercase_words(chunks.take(uncached_indices))
        encoded_words = words.dictionary_encode()
        matches = self._best_matches(encoded_words.dictionary)
        has_match = np.zeros(len(chunks), bool)
        has_match[
            uncached_indices[
                chunk_indices[np.isin(encoded_words.indices.to_numpy(), list(matches))]
            ]
        ] = True
        if (
            sum(array.nbytes for array in unmatched_cache) < _MAX_CACHE_BYTES
            and not has_match[uncached_indices].all()
        ):
            unmatched_cache.append(
                chunks.take(uncached_indices[~has_match[uncached_indices]])
            )
        return has_match, {
            encoded_words.dictionary[index].as_py(): match
            for index, match in matches.items()
        }

    def _best_matches(self, words: pa.Array) -> dict[int, tuple[int, float, str]]:
        """Map each matching word's index to the ``(edits, weight, term)`` of its closest term.

        Ties in edit distance are broken by highest weight.
        """
        trie = LexiconTrie(
            {term: len(weights) - 1 for term, weights in self.weights.items()}
        )
        best = {}
        for index, term, edits in trie.match(deobfuscate_words(words)):
            if words[index].as_py() not in self.ordinary:
                match = edits, self.weights[term][edits], term
                best[index] = min(
                    best.get(index, match),
                    match,
                    key=lambda candidate: (candidate[0], -candidate[1]),
                )
        return best


@lru_cache(maxsize=1)
def _get_unmatched_chunk_cache(lexicon: uuid.UUID) -> list[pa.Array]:
    """Return the per-process cache of chunks known to contain no term from the lexicon.

    Only the first chunks seen are cached, which is enough to cover common words.
    """
    return []


def _extract_lowercase_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize chunks into lowercase words and return them with their source chunk indices.

    Chunks must not contain whitespace or uppercase ASCII letters. A purely alphabetic chunk is a single word.
    """
    is_alpha = pc.ascii_is_alpha(chunks).to_numpy(zero_copy_only=False)
    alpha_indices = np.flatnonzero(is_alpha)
    non_alpha_indices = np.flatnonzero(~is_alpha)
    joined_chunks = "\n".join(to_python_list(chunks.take(non_alpha_indices)))
    tokens = pa.array(
        [token.lower() for token in _WORD_OR_BREAK.findall(joined_chunks)], chunks.type
    )
    is_newline = pc.equal(tokens, "\n").to_numpy(zero_copy_only=False)
    chunk_indices = np.concatenate(
        [alpha_indices, non_alpha_indices[np.cumsum(is_newline)[~is_newline]]]
    )
    return (
        pa.concat_arrays([chunks.take(alpha_indices), tokens.filter(~is_newline)]),
        chunk_indices,
    )


def _find_words_in_chunks(text: str, chunks: Iterable[str]) -> Iterator[regex.Match]:
    """Yield a regex match for each word in the given whitespace-delimited chunks of ``text``.

    Chunks must be listed in order of appearance, including every repeated occurrence.
    """
    end = 0
    for chunk in chunks:
        is_delimited = False
        while not is_delimited:
            start = text.index(chunk, end)
            end = start + len(chunk)
            is_delimited = not (text[start - 1 : start] + text[end : end + 1]).strip(
                string.whitespace
            )
        yield from _WORD.finditer(text, start, end)


def compute_context_weight(text: str, start: int, end: int) -> float:
    """Return the context multiplier for the term at ``text[start:end]``.

    The result is below 1 if the term is quoted, reported or negated, and above 1 if it targets the reader.
    """
    text_before = (
        text[max(start - _WINDOW_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
    )
    text_after = text[end : end + _WINDOW_CHARACTERS].partition("\n")[0].lower()
    words_before = _WORD.findall(_SENTENCE_END.split(text_before)[-1])[-_WINDOW_WORDS:]
    words_after = _WORD.findall(_SENTENCE_END.split(text_after)[0])[:_WINDOW_WORDS]
    is_quoted = text_before.startswith(">") or bool(
        _CLOSE_QUOTE.search(text_after) and _OPEN_QUOTE.search(text_before)
    )
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(
        words_before + words_after if is_quoted else words_before
    )
    is_negated = not _NEGATION_WORDS.isdisjoint(words_before[-3:])
    targets_reader = not (
        is_quoted
        or is_negated
        or _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after[:1])
    )
    return (
        _QUOTED**is_quoted
        * _REPORTED**is_reported
        * _DENIED**is_negated
        * _ADDRESSED**targets_reader
    )
