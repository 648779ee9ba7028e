"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that tasks memory-map."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reviewmill.llm.arrays import to_list_array, hash_rows, lengths_to_offsets, runs
from reviewmill.sources.parquet import resolve_arrow_path

_KEYS_PER_BUCKET = 16

# Maximum shards a task caches per table. A process is limited to about 65,000 mmaps; unmapped shards consume memory.
_MAPPED_SHARDS, _READ_SHARDS = 8192, 128


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign keys to shards by equal-width hash ranges, so sorted keys are also sorted by shard."""
    return (keys >> 32) * np.uint64(num_shards) >> 32


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table on shared storage, with one Arrow file per shard.

    The upper 32 bits of a key select the shard and a bucket of about 16 sorted keys, so only the lower 32 bits are
    stored. This gives a false positive rate of about four in a billion, unless ``whole_keys`` is set. Counts are
    highly repetitive, so each shard's rows are dictionary-encoded.
    """

    folder: str
    shards: int
    width: int
    whole_keys: bool = False

    @property
    def is_mounted(self) -> bool:
        return self.folder.startswith(("file:", "/"))

    def write(self, shard_id: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct keys and their values, one column per key. Idempotent across task retries."""
        num_buckets = len(keys) // _KEYS_PER_BUCKET + 1
        bucket_ids, stored_keys = self._split(keys, num_buckets)
        sort_order = np.argsort(
            keys if self.whole_keys else bucket_ids << 32 | stored_keys
        )
        _, unique_indices, codes = np.unique(
            hash_rows(values), return_index=True, return_inverse=True
        )
        arrays = {
            "directory": lengths_to_offsets(
                np.bincount(bucket_ids, minlength=num_buckets)
            ).astype(np.int32),
            "keys": stored_keys[sort_order],
            "codes": codes[sort_order].astype(np.min_scalar_type(len(unique_indices))),
            "rows": values[:, unique_indices]
            .astype(np.min_scalar_type(values.max(initial=0)))
            .ravel(),
        }
        batch = pa.record_batch(
            {
                name: to_list_array([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        fs, path = resolve_arrow_path(f"{self.folder}/{shard_id}.arrow")
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, path)

    def open(self, shard_id: int) -> "Shard":
        """Memory-map a shard, or read it into memory if the storage isn't mounted."""
        fs, path = resolve_arrow_path(f"{self.folder}/{shard_id}.arrow")
        with (
            pa.memory_map(path) if self.is_mounted else fs.open_input_file(path)
        ) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        directory, keys, codes, rows = (
            column.values.to_numpy() for column in batch.columns
        )
        return Shard(
            self, directory, keys, codes, rows.reshape(self.width, -1), batch.nbytes
        )

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group sorted keys by shard, yielding (shard id, keys) pairs."""
        return (
            (shard_id, keys[rows])
            for shard_id, rows in runs(get_shard_ids(keys, self.shards))
        )

    def _split(
        self, keys: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets_in_shard = (keys >> 32) * np.uint64(self.shards) & 0xFFFFFFFF
        bucket_ids = (offsets_in_shard * np.uint64(num_buckets) >> 32).astype(np.int64)
        return bucket_ids, keys if self.whole_keys else keys.astype(np.uint32)


@dataclass(frozen=True)
class Shard:
    table: ShardedHashTable
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    size_bytes: int

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key (zeros if missing), using a vectorized binary search of the buckets."""
        values = np.zeros((self.table.width, len(keys)), np.int64)
        if not len(self.keys):
            return values
        bucket_ids, search_keys = self.table._split(keys, len(self.directory) - 1)
        pos = self.directory[bucket_ids].astype(np.intp)
        end = self.directory[bucket_ids + 1]
        remaining = end - pos
        for _ in range(int(remaining.max(initial=1) - 1).bit_length()):
            half = remaining >> 1
            pos += half * (self.keys.take(pos + half, mode="clip") <= search_keys)
            remaining -= half
        found = np.flatnonzero(
            (self.keys.take(pos, mode="clip") == search_keys) & (pos < end)
        )
        values[:, found] = self.rows.take(self.codes[pos[found]], axis=1)
        return values


class MemoryMappedTable:
    """A per-task view of a table. Shards are memory-mapped lazily, and workers on the same host share the pages.

    Only the first shards opened are cached. Every lookup scans the shards in order, so LRU would perform worse.
    """

    def __init__(self, table: ShardedHashTable) -> None:
        self._table = table
        self._shards: dict[int, Shard] = {}
        self._room = _MAPPED_SHARDS if table.is_mounted else _READ_SHARDS

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key. The keys must be sorted."""
        results = [np.zeros((self._table.width, 0), np.int64)]
        for shard_id, shard_keys in self._table.by_shard(keys):
            shard = self._shards.get(shard_id) or self._table.open(shard_id)
            if len(self._shards) < self._room:
                self._shards[shard_id] = shard
            results.append(shard.look_up(shard_keys))
        return np.concatenate(results, axis=1)
