"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. Pieces are hash-partitioned into shards of bounded size, so
each shard is a random sample of the corpus regardless of skew in source or length, and tokens are shuffled once.
Within a shard, each sequence starts with the longest remaining piece, and a subset-sum search over the remaining
lengths fills as much of its capacity as possible.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.arrays import (
    to_list_array,
    bytes_to_lists,
    lists_to_bytes,
    lengths_to_offsets,
    positions_within_runs,
    release_freed_memory,
    run_starts,
    runs,
    iter_text_slices,
    take_rows,
)
from reviewmill.llm.bpe import distribute_tokenizer
from reviewmill.llm.frames import (
    estimate_num_shards,
    hash_shard_id,
    select_ids_and_texts,
)

SHARD_BYTES = 24 << 20

# Duplicate rows hash to the same shard. Up to this many per id cause negligible skew.
_ROWS_PER_ID = 64
# Output is copied several times, partly outside the JVM heap, so emit it in small batches.
_TOKENS_PER_BATCH = 250_000

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = """sequence_id long, n_tokens long, ids array<int>,
    doc_ids array<long>, starts array<long>, lengths array<long>"""


def pack_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece.

    The columns are doc_id, start, length, doc_tokens, ids, sequence_id and offset (within that sequence).

    Each document is encoded with the tokenizer file and terminated with ``end_id``; ``ids`` holds a piece's token
    ids as little-endian 32-bit integers. Sequences have no gaps and at most ``capacity`` tokens. Sequence ids are
    unique but not consecutive. A task holds the tokens of about ``shard_bytes`` of text at a time.

    Null and empty texts encode to just ``end_id``. Very long texts are split into pieces spread across shards. Every
    row is packed, including duplicates and rows with a null id. Pieces of equal length are assigned in id order, so
    the result is independent of input order and partitioning, unless an id has over 64 rows: pieces are then sharded
    by input position to avoid skew from duplicates. Other columns are ignored. Empty input returns no rows.
    """
    pieces, num_shards = _build_sharded_pieces(
        docs, tokenizer, end_id, capacity, shard_bytes
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_to_sequences(batches, num_shards, capacity)

    return pieces.groupBy("shard").applyInArrow(
        pack_shard, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents as in ``pack_pieces``, but return one row per sequence, ready for a data loader.

    ``ids`` holds the sequence's ``n_tokens`` token ids, unpadded. ``doc_ids``, ``starts`` and ``lengths`` describe
    its pieces in order, for building attention masks and position ids.
    """
    pieces, num_shards = _build_sharded_pieces(
        docs, tokenizer, end_id, capacity, shard_bytes
    )

    def assemble_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _assign_to_sequences(batches, num_shards, capacity):
            first_indices = run_starts(batch["sequence_id"].to_numpy())
            piece_offsets, tokens = np.append(
                first_indices, len(batch)
            ), bytes_to_lists(batch["ids"])
            token_offsets = tokens.offsets.to_numpy()[piece_offsets].astype(np.int64)
            columns = {
                "sequence_id": batch["sequence_id"].take(first_indices),
                "n_tokens": np.diff(token_offsets),
            }
            columns["ids"] = to_list_array(token_offsets, tokens.values)
            columns |= {
                f"{name}s": to_list_array(piece_offsets, batch[name])
                for name in ("doc_id", "start", "length")
            }
            yield pa.record_batch(columns)

    return pieces.groupBy("shard").applyInArrow(assemble_sequences, _SEQUENCES_SCHEMA)


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Bin-pack a histogram of piece lengths, yielding each pattern of lengths and the number of sequences using it."""
    remaining = dict(counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            lengths, remaining, capacity - longest
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield sorted(pattern.elements(), reverse=True), repeats


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], target: int
) -> Counter:
    """Return the piece counts per length whose total is closest to ``target`` without exceeding it.

    ``lengths`` must be sorted. Reachable sums are tracked in a bitset, where bit ``s`` represents the sum ``s``. Long
    pieces are tried first and the search stops at the first exact fit, saving short pieces to fill later sequences.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        history.append((length, reachable))
        copies = min(counts[length], target // length)
        step = 1
        while copies > 0:
            reachable |= (reachable << min(step, copies) * length) & mask
            copies, step = copies - step, 2 * step
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_sharded_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    get_tokenizer().encode(batch["text"][row_slice]),
                    end_id,
                    capacity,
                )
        release_freed_memory()

    num_shards = estimate_num_shards(docs, shard_bytes)
    pieces = select_ids_and_texts(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    if (
        not docs.groupBy(F.col("doc_id").cast("long"))
        .count()
        .filter(F.col("count") > _ROWS_PER_ID)
        .count()
    ):
        return (
            pieces.withColumn(
                "shard", hash_shard_id(num_shards, "doc_id", "start", "ids")
            ),
            num_shards,
        )
    # Sort so that a retried task assigns the same ids to its pieces, regardless of input row order.
    sorted_pieces = pieces.sortWithinPartitions(pieces.columns)
    return (
        sorted_pieces.withColumn(
            "shard", hash_shard_id(num_shards, F.monotonically_increasing_id())
        ),
        num_shards,
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = positions_within_runs(piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    ids = lists_to_bytes(to_list_array(lengths_to_offsets(lengths), tokens))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": ids,
        }
    )


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], num_shards: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's pieces in packing order, with sequence_id and offset. A sequence never spans batches."""
    shard = pa.Table.from_batches(batches)
    plan = plan_sequences(Counter(shard["length"].to_numpy().tolist()), capacity)
    sequences = [lengths for lengths, repeats in plan for _ in range(repeats)]
    slot_lengths = np.concatenate(sequences)
    piece_counts = np.array([len(lengths) for lengths in sequences])
    sort_indices = pc.sort_indices(
        shard, [(name, "ascending") for name in ("length", "doc_id", "start", "ids")]
    )
    slot_to_row = np.empty(len(slot_lengths), np.int64)
    slot_to_row[np.argsort(slot_lengths, kind="stable")] = sort_indices.to_numpy()
    token_offsets = lengths_to_offsets(slot_lengths)[:-1]
    sequence_ids = (
        np.repeat(np.arange(len(piece_counts)), piece_counts) * num_shards
        + shard["shard"][0].as_py()
    )
    sequence_starts = np.repeat(
        token_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    for _, row_slice in runs(sequence_starts // _TOKENS_PER_BATCH):
        batch = take_rows(shard.drop_columns("shard"), slot_to_row[row_slice])
        batch = batch.append_column("sequence_id", pa.array(sequence_ids[row_slice]))
        yield batch.append_column(
            "offset", pa.array(token_offsets[row_slice] - sequence_starts[row_slice])
        )
