"""Batch tokenization with dictionary encoding, so that expensive operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reviewmill.llm.arrays import to_python_list


class DictionaryEncodedWords(NamedTuple):
    """A tokenized batch in which text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, followed by that of the empty string, which is never a token."""
        words = [*to_python_list(self.distinct.cast(pa.binary())), b""]
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace, dropping empty tokens. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return DictionaryEncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_lowered(texts: pa.Array) -> DictionaryEncodedWords:
    """Lowercase ASCII letters, then tokenize with ``split_words``."""
    return split_words(pc.ascii_lower(texts))
