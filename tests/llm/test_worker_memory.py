"""Tests that per-task off-heap memory usage stays bounded. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from reviewmill.llm import near_duplicates
from reviewmill.llm.bpe import resolve_tokenizer_path
from reviewmill.llm.frames import configure_workers
from reviewmill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from reviewmill.llm.packing import pack_pieces, pack_sequences
from reviewmill.llm.shingles import numbered_sets
from tests.llm.corpus import make_documents_df, generate_text


def test_workers_use_system_memory_pool(spark):
    configure_workers(spark)

    def get_pool_backend(batches):
        for _ in batches:
            yield pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})

    assert (
        spark.range(1, numPartitions=1)
        .mapInArrow(get_pool_backend, "pool string")
        .first()
        .pool
        == "system"
    )


@pytest.mark.parametrize("pack", [pack_pieces, pack_sequences])
def test_packing_does_not_copy_entire_shard(spark, monkeypatch, pack):
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda _, function, schema: function
    )
    pack_shard = pack(make_documents_df(spark, ["text"]), resolve_tokenizer_path(), 1)
    pieces = [
        {"doc_id": doc_id, "start": 0, "length": length, "doc_tokens": length}
        | {"ids": np.full(length, doc_id, "<i4").tobytes(), "shard": 0}
        for doc_id, length in enumerate(
            np.random.default_rng(1).integers(1, 2049, 5000).tolist()
        )
    ]
    shard = [
        pa.RecordBatch.from_pylist(pieces[start : start + 700])
        for start in range(0, len(pieces), 700)
    ]

    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    token_counts = 0
    sequence_ids = []
    for batch in pack_shard(iter(shard)):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        ids = batch["ids"]
        ids = (
            np.frombuffer(b"".join(ids.to_pylist()), "<i4")
            if pack is pack_pieces
            else ids.flatten()
        )
        token_counts += np.bincount(ids, minlength=len(pieces))
        sequence_ids += batch["sequence_id"].unique().to_pylist()
    assert max(allocated_bytes) < sum(batch.nbytes for batch in shard) / 4
    assert token_counts.tolist() == [
        piece["length"] for piece in pieces
    ] and sequence_ids == [*range(len(sequence_ids))]


def test_skewed_group_is_verified_in_bounded_tiles(spark, monkeypatch):
    config = SimilarityConfig(tile_shingles=2000)

    def bounded_numbered_sets(texts, size):
        shingle_sets = numbered_sets(texts, size)
        if sum(map(len, shingle_sets)) > 4 * config.tile_shingles:
            raise MemoryError(f"A tile holds {sum(map(len, shingle_sets))} shingles")
        return shingle_sets

    monkeypatch.setattr(near_duplicates, "numbered_sets", bounded_numbered_sets)
    large_group_texts = [f"{generate_text(0, 100)} ending{i}" for i in range(600)]
    paired_texts = [
        f"{generate_text(i, 100)} {suffix}"
        for i in range(1, 301)
        for suffix in ("one", "other")
    ]
    assert (
        group_near_duplicates(
            make_documents_df(spark, large_group_texts + paired_texts), config
        )
        .filter("kept")
        .count()
        == 301
    )
