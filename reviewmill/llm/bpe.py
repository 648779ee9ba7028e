"""Encode text to BPE token ids and decode it again, without a shuffle.

Each task builds a trie of the distinct words in a text slice and traverses it depth first, so shared prefixes are
encoded only once.
"""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reviewmill.llm.arrays import (
    bytes_to_lists,
    lists_to_bytes,
    lengths_to_offsets,
    runs,
)
from reviewmill.llm.frames import configure_workers, sanitize_text
from reviewmill.llm.tokenizer import Tokenizer, parse_tokenizer

_DECODE_BATCH_SIZE = 1 << 20


def resolve_tokenizer_path(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast the tokenizer definition and return a loader for use in tasks. Only the driver needs the file."""
    configure_workers(spark)
    definition = Path(path).read_text(encoding="utf-8")
    parse_tokenizer(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    return lambda: parse_tokenizer(broadcast_definition.value)


def encode(
    docs: DataFrame,
    path: str,
    text_col: str = "text",
    ids_col: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Add a column of token ids, matching the ``tokenizers`` library's output without added special tokens.

    The ids are an integer array or, if ``packed``, a binary of little-endian 32-bit integers, which Spark transfers
    much faster. Null and empty texts produce no ids. Rows are encoded independently, without deduplication or
    truncation. An empty DataFrame stays empty, and an existing ``ids_col`` column is overwritten.
    """
    get_tokenizer = distribute_tokenizer(docs.sparkSession, path)

    @F.arrow_udf("binary" if packed else "array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        encoded = get_tokenizer().encode(texts)
        return lists_to_bytes(encoded) if packed else encoded

    return docs.withColumn(ids_col, bpe_encode(sanitize_text(text_col)))


def decode(
    docs: DataFrame, path: str, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from token ids in either ``encode`` output format. Special tokens are kept.

    A tokenizer without a decoder joins its tokens with spaces. Null and unknown ids are skipped, and a null list
    decodes to an empty string. Rows are decoded independently, and an existing ``text_col`` column is overwritten.
    """
    get_tokenizer = distribute_tokenizer(docs.sparkSession, path)
    packed = docs.schema[ids_col].dataType == BinaryType()

    @F.arrow_udf("string")
    def bpe_decode(values: pa.Array) -> pa.Array:
        ids = bytes_to_lists(values.fill_null(b"")) if packed else values.fill_null([])
        batches = runs(
            lengths_to_offsets(ids.value_lengths().to_numpy())[:-1]
            // _DECODE_BATCH_SIZE
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(get_tokenizer().decode(ids[rows]) for _, rows in batches),
            ]
        )

    return docs.withColumn(text_col, bpe_decode(ids_col))
