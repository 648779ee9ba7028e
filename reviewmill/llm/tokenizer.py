"""A byte-level BPE tokenizer, loaded from the JSON format of the ``tokenizers`` library."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from reviewmill.llm.arrays import to_list_array, to_python_list, iter_text_slices
from reviewmill.llm.merges import MergeTable
from reviewmill.llm.words import split_words

# Vocabularies map printable bytes to themselves and all other bytes to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

# Normalizer and pre-tokenizer config for tokenizers that lowercase their input and drop whitespace.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_OR_BREAK = regex.compile(_WORD + r"|\n")

# Latin, Cyrillic, punctuation, kana, ideographs and Hangul whose NFC and casing are stable across Unicode versions.
_NFC_STABLE_PATTERN = "^[!-~¡-ſЀ-џ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]*$"

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from words.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Cap the word cache, since the lookup for every slice needs several times the cache's size in memory.
_MAX_CACHE_BYTES = 4 << 20


class Tokenizer:
    """Encodes and decodes Arrow batches, matching ``tokenizers`` exactly. Rejects models other than byte-level BPE."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _validate_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.size = max(id_to_token) + 1
        self._merges = MergeTable(
            [vocabulary[char + end] for end in ("", suffix) for char in alphabet],
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
            self.size,
        )

        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        self._special_words = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        self._remembered = pa.array([], pa.string()), self._special_ids[:0]

        preprocessor_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        steps = (spec["normalizer"] or {}).get("normalizers"), spec[
            "pre_tokenizer"
        ].get("pretokenizers")
        self._drops_white_space = steps == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)

        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(self.size + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. No special tokens are added, but those in the text map to their own ids."""
        return pa.concat_arrays(
            [
                self._special_ids[:0],
                *(self._encode(texts[rows]) for rows in iter_text_slices(texts)),
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        null_indices = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        valid_tokens = to_list_array(
            offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
        )
        if not self._decodes_bytes:
            return pc.binary_join(valid_tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_python_list(pc.binary_join(valid_tokens, b""))
            ],
            pa.string(),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_white_space:
            return self._encode_words(self._split_any(texts))
        chunks = split_words(texts)
        return _concat_list_runs(
            self._encode_chunks(chunks.distinct).take(chunks.codes), chunks.offsets
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode whitespace-free chunks. The first chunks seen are cached, which covers the most frequent ones."""
        cached_chunks, encodings = self._remembered
        indices = pc.index_in(chunks, cached_chunks).fill_null(-1).to_numpy().copy()
        cache_misses = chunks.filter(indices < 0).cast(cached_chunks.type)
        indices[indices < 0] = len(cached_chunks) + np.arange(len(cache_misses))
        encodings = pa.concat_arrays(
            [encodings, self._encode_words(self._split_chunks(cache_misses))]
        )
        if cached_chunks.nbytes + encodings.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = (
                pa.concat_arrays([cached_chunks, cache_misses]),
                encodings,
            )
        return encodings.take(indices)

    def _encode_words(self, words: pa.ListArray) -> pa.ListArray:
        unique_words = pc.unique(words.values).sort()
        encodings = pa.concat_arrays(
            [self._special_ids, self._merges.encode(unique_words)]
        )
        codes = pc.index_in(
            words.values, pa.concat_arrays([self._special_words, unique_words])
        )
        return _concat_list_runs(encodings.take(codes), words.offsets.to_numpy())

    def _split_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize whitespace-free chunks. NFC-stable chunks without special tokens share a single regex pass."""
        use_fast_path = pc.match_substring_regex(chunks, _NFC_STABLE_PATTERN)
        for token in self._specials:
            use_fast_path = pc.and_not(use_fast_path, pc.match_substring(chunks, token))
        lines = "\n".join([*to_python_list(chunks.filter(use_fast_path)), ""])
        matches = pa.array(_WORD_OR_BREAK.findall(lines.lower()), pa.binary())
        is_break = pc.equal(matches, b"\n").to_numpy(zero_copy_only=False)
        break_indices = np.flatnonzero(is_break)
        words = to_list_array(
            np.append(0, break_indices - np.arange(len(break_indices))),
            matches.filter(~is_break),
        )
        use_fallback = ~use_fast_path.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                use_fallback,
                len(words) + np.cumsum(use_fallback),
                np.cumsum(~use_fallback),
            )
            - 1
        )
        return pa.concat_arrays(
            [words, self._split_any(chunks.filter(use_fallback))]
        ).take(indices)

    def _split_any(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._split(text) for text in to_python_list(texts)], pa.list_(pa.binary())
        )

    def _split(self, text: str) -> list[bytes]:
        words = []
        for position, part in enumerate(self._special_pattern.split(text)):
            if position % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words.extend(
                    _token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                    if word
                )
        return words


@lru_cache(maxsize=2)
def parse_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, caching it per process."""
    return Tokenizer(definition)


def _validate_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        unsupported += (
            ["normalized"] if token["normalized"] and spec["normalizer"] else []
        )
    unsupported += (
        ["decoder"]
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
        else []
    )
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(_CODE_POINT_TO_BYTE[ord(char)] for char in token)
        if _CODE_POINT_TO_BYTE.keys() >= {*map(ord, token)}
        else token.encode()
    )


def _concat_list_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)
