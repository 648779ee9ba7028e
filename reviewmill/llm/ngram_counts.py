"""Count the words and n-grams of a corpus into sharded hash tables, with one shuffle per table.

Counts are pre-aggregated within each task, hash-partitioned by the full n-gram and summed again, so a frequent word
or phrase emits only one row per text slice. They are shuffled in compressed blocks, with small ids for frequent words.
Each shard of an order is written out and emits its contribution to the next lower order. Nothing is pruned.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    positions_within_runs,
    run_starts,
    runs,
    iter_text_slices,
)
from reviewmill.llm.hash_arrays import (
    ShardedHashTable,
    MemoryMappedTable,
    get_shard_ids,
)
from reviewmill.llm.words import split_lowered

# Word ids. Id 0 is reserved for unknown words.
_START, _FIRST_WORD = 1, 2

# Layout of the values stored per n-gram. Below the highest order, COUNT is the continuation count (distinct preceding
# words). It is followed by the total count of the extensions and the number of them with a count of 1, 2 and 3+.
COUNT, TOTAL, EXTENSIONS = 0, 1, slice(2, 5)
LOWER_ORDER_WIDTH = 5

_BLOCKS_SCHEMA = "shard long, block binary"


class TokenBatch:
    """A batch of texts as a flat array of word ids. Each text has ``order - 1`` start tokens and one end token."""

    def __init__(
        self, texts: pa.Array, vocabulary: MemoryMappedTable, order: int
    ) -> None:
        hashes, codes, self.lengths = _tokenize(texts)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        ids, counts = vocabulary.look_up(unique_hashes)[:, inverse]
        self.order = order
        self.counts = counts[codes]
        self.places = positions_within_runs(self.lengths) + np.repeat(
            lengths_to_offsets(self.lengths + order - 1)[:-1] + order - 1, self.lengths
        )
        self.ids = np.full(len(codes) + len(texts) * (order - 1), _START, np.uint64)
        self.ids[self.places] = ids[codes]

    def windows(self, size: int) -> list[np.ndarray]:
        """Return sliding windows of ``size`` ids as columns. Row ``p - size + 1`` is the window ending at ``p``."""
        return [
            self.ids[start : len(self.ids) - size + 1 + start] for start in range(size)
        ]


def count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> None:
    """Write the id and count of every word, including the end token, to ``vocabulary``, keyed by word hash."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                hashes, codes, _ = _tokenize(batch["text"][row_slice])
                counts = np.bincount(codes, minlength=len(hashes)).astype(np.uint64)
                yield _encode_blocks(
                    get_shard_ids(hashes, vocabulary.shards), np.stack([hashes, counts])
                )

    def write_vocabulary_shard(
        shard_id: int, blocks: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        matrix = _decode_blocks(blocks, 2).astype(np.uint64)
        hashes, (_, counts) = _sum_by_key(matrix[0], matrix, 1)
        ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
        ids = _FIRST_WORD + ranks * vocabulary.shards + shard_id
        vocabulary.write(shard_id, hashes, np.stack([ids, counts.astype(np.int64)]))
        yield from ()

    _run_and_clean_shuffle(
        _map_shards(
            texts.mapInArrow(compute_partial_counts, _BLOCKS_SCHEMA),
            vocabulary.shards,
            write_vocabulary_shard,
        )
    )


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, tables: Sequence[ShardedHashTable]
) -> None:
    """Populate the n-gram tables for orders 1, 2, ... in one pass over the texts."""
    max_order = len(tables)
    num_shards = tables[0].shards

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_lookup = MemoryMappedTable(vocabulary)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                tokens = TokenBatch(batch["text"][row_slice], word_lookup, max_order)
                ngrams = [
                    _downcast_to_uint32(tokens.ids[tokens.places - lag])
                    for lag in reversed(range(max_order))
                ]
                yield _aggregate_to_blocks(
                    ngrams, [np.ones(len(tokens.places), np.uint32)], num_shards
                )

    def make_shard_writer(order: int) -> Callable:
        def write_ngram_shard(
            shard_id: int, blocks: pa.Array
        ) -> Iterator[pa.RecordBatch]:
            table = tables[order - 1]
            matrix = _decode_blocks(blocks, order + table.width)
            keys, matrix = _sum_by_key(hash_rows(matrix[:order]), matrix, order)
            table.write(shard_id, keys, matrix[order:])
            if order > 1:
                *ngrams, counts = matrix[: order + 1].compress(
                    matrix[order + COUNT] > 0, axis=1
                )
                zeros = np.zeros_like(counts)
                yield _aggregate_to_blocks(
                    ngrams[1:], [zeros + 1, zeros, zeros, zeros, zeros], num_shards
                )
                yield _aggregate_to_blocks(
                    ngrams[:-1],
                    [zeros, counts, counts == 1, counts == 2, counts > 2],
                    num_shards,
                )

        return write_ngram_shard

    blocks = texts.mapInArrow(compute_partial_counts, _BLOCKS_SCHEMA)
    for order in range(max_order, 0, -1):
        blocks = _map_shards(blocks, num_shards, make_shard_writer(order))
    _run_and_clean_shuffle(blocks)


def _run_and_clean_shuffle(df: DataFrame) -> None:
    """Evaluate ``df`` to trigger its shard writes, and free its shuffle files without waiting for garbage collection."""
    rdd = df.rdd
    rdd.count()
    rdd.cleanShuffleDependencies(blocking=True)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, each token's index into them, and token counts per text. The end token is the empty word."""
    words = split_lowered(texts)
    return (
        words.hashes(),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.lengths + 1,
    )


def _map_shards(
    blocks: DataFrame, num_shards: int, write_shard: Callable[[int, pa.Array], Iterator]
) -> DataFrame:
    """Call ``write_shard`` with the blocks of each shard, including empty shards, and return the blocks it yields."""
    placeholders = blocks.sparkSession.range(num_shards).select(
        F.col("id").alias("shard"), F.lit(None).cast("binary")
    )

    def process_shard(group: pa.Table) -> pa.Table:
        output_batches = write_shard(
            group["shard"][0].as_py(), group["block"].drop_null()
        )
        return pa.Table.from_batches(
            output_batches, pa.schema({"shard": pa.int64(), "block": pa.binary()})
        )

    return (
        blocks.union(placeholders)
        .groupBy("shard")
        .applyInArrow(process_shard, _BLOCKS_SCHEMA)
    )


def _downcast_to_uint32(values: np.ndarray) -> np.ndarray:
    return (
        values.astype(np.uint32, copy=False)
        if values.max(initial=0) < 1 << 32
        else values
    )


def _sum_by_key(
    keys: np.ndarray, matrix: np.ndarray, num_label_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and one column per key, keeping the first ``num_label_rows`` rows and summing the rest."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    first_indices = sort_indices[starts]
    ends = np.append(starts, len(keys))[1:] - 1
    cumulative_sums = (
        np.cumsum(row[sort_indices], dtype=np.uint64)[ends]
        for row in matrix[num_label_rows:]
    )
    sums = [
        _downcast_to_uint32(np.diff(row, prepend=np.uint64(0)))
        for row in cumulative_sums
    ]
    return keys[first_indices], np.stack(
        [*matrix[:num_label_rows].take(first_indices, axis=1), *sums]
    )


def _aggregate_to_blocks(
    ngrams: list[np.ndarray], values: list[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    keys, matrix = _sum_by_key(
        hash_rows(ngrams), np.stack(ngrams + values), len(ngrams)
    )
    return _encode_blocks(get_shard_ids(keys, num_shards), matrix)


def _encode_blocks(shard_ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """Encode one block per shard. Sorting and compressing each byte plane separately shrinks a trigram to four bytes."""
    sort_indices = np.argsort(shard_ids << 32 | matrix[0].astype(np.uint32))
    matrix = matrix.take(sort_indices, axis=1)
    planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, matrix.itemsize).transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    block_shard_ids = []
    blocks = []
    for shard_id, shard_slice in runs(shard_ids[sort_indices]):
        stream = compressor.compressobj()
        chunks = [bytes([matrix.itemsize])]
        for plane in np.ascontiguousarray(planes[:, :, shard_slice]).reshape(
            -1, shard_slice.stop - shard_slice.start
        ):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        block_shard_ids.append(shard_id)
        blocks.append(b"".join([*chunks, stream.flush()]))
    return pa.record_batch(
        {
            "shard": pa.array(block_shard_ids, pa.int64()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _decode_blocks(blocks: pa.Array, num_rows: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.zeros((num_rows, 0), np.uint32)]
    for block in blocks.to_pylist():
        planes = np.frombuffer(
            decompressor.decompressobj().decompress(block[1:]), np.uint8
        )
        value_bytes = np.stack(
            tuple(planes.reshape(num_rows, block[0], -1).transpose(1, 0, 2)), axis=-1
        )
        chunks.append(value_bytes.view(f"u{block[0]}").reshape(num_rows, -1))
    return np.concatenate(chunks, axis=1)
