"""Replace output folders so that readers never see a partial result or a mix of two versions.

An output folder ``out`` may have these siblings:

* ``out.staging-<id>``: a new version being written;
* ``out.backup``: the previous version during the swap;
* ``out.retired/<time>-<id>``: archived versions and leftovers from interrupted runs.

A run deletes only its own staging folder. Data from earlier runs is archived instead, so a wrong output path
causes no data loss; expire ``out.retired`` with a storage retention policy. Each output supports one writer at a time,
and a swap is only as atomic as the file system's rename.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from reviewmill.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)


class PublishedOutput:
    """A published output folder that can be overwritten in full or by partition."""

    def __init__(self, storage: Storage, path: str) -> None:
        self._storage = storage
        self.path = path.rstrip("/")
        self._staging_prefix = f"{self.path}.staging-"
        self._backup = f"{self.path}.backup"
        self._partition_backup_prefix = f"{self.path}.backup-"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path that replaces the output if the block succeeds."""
        with self._staging() as staging_path:
            yield staging_path
            self._swap(staging_path, self.path, self._backup)

    @contextmanager
    def replacing_partitions(self, partitions: Iterable[str]) -> Iterator[str]:
        """Like ``replacing``, but only for the given partitions. Any of them the block doesn't write are archived."""
        with self._staging() as staging_path:
            yield staging_path
            for partition in partitions:
                target = f"{self.path}/{partition}"
                if self._storage.exists(f"{staging_path}/{partition}"):
                    self._swap(
                        f"{staging_path}/{partition}",
                        target,
                        self._partition_backup_prefix + partition,
                    )
                elif self._storage.exists(target):
                    self._retire(target)

    def is_published(self) -> bool:
        """Recover from any interrupted swap, then return whether a complete version exists."""
        self.recover()
        return self._storage.exists(self.path)

    def retired(self) -> tuple[int, int]:
        """Return the number of archived folders awaiting expiry and their total size in bytes."""
        archive_dir = f"{self.path}.retired"
        num_folders = len(self._storage.names(archive_dir))
        return num_folders, self._storage.size(archive_dir) if num_folders else 0

    def recover(self) -> None:
        """Clean up after an interrupted run: roll back incomplete swaps and archive leftover folders."""
        self._settle(self.path, self._backup)
        for partition in self._suffixes(self._partition_backup_prefix):
            self._settle(
                f"{self.path}/{partition}", self._partition_backup_prefix + partition
            )
        for suffix in self._suffixes(self._staging_prefix):
            self._retire(self._staging_prefix + suffix)

    @contextmanager
    def _staging(self) -> Iterator[str]:
        self.recover()
        with self._storage.temporary_folder(self._staging_prefix) as staging_dir:
            yield f"{staging_dir}/new"
        log.info(
            "Published %s; retired beside it: %d folders with %d bytes",
            self.path,
            *self.retired(),
        )

    def _swap(self, staging_path: str, target: str, backup: str) -> None:
        if self._storage.exists(target):
            self._storage.move(target, backup)
        try:
            self._storage.move(staging_path, target)
        finally:
            self._settle(target, backup)

    def _settle(self, target: str, backup: str) -> None:
        """Finalize or roll back a swap: archive any backup if the target exists, otherwise restore it."""
        if not self._storage.exists(backup):
            return
        if self._storage.exists(target):
            self._retire(backup)
        else:
            log.warning("Restoring the previous version of %s", target)
            self._storage.move(backup, target)

    def _retire(self, folder: str) -> None:
        archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._storage.move(
            folder, f"{self.path}.retired/{archive_id}-{folder.rpartition('/')[2]}"
        )

    def _suffixes(self, prefix: str) -> list[str]:
        stem = prefix.rpartition("/")[2]
        return [
            path.rpartition("/")[2].removeprefix(stem)
            for path in self._storage.glob(f"{escape_glob(prefix)}*")
        ]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any existing output at ``path``, and read it back."""
    spark = df.sparkSession
    with PublishedOutput(Storage(spark), path).replacing() as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def append_subfolder(df: DataFrame, path: str) -> None:
    """Append a Parquet subfolder to a dataset with a single rename."""
    with stage_subfolder(Storage(df.sparkSession), path) as staging_path:
        df.write.parquet(staging_path)


@contextmanager
def stage_subfolder(storage: Storage, path: str) -> Iterator[str]:
    """Yield a staging path hidden from the dataset's readers, and move it to ``path`` if the block succeeds."""
    with storage.temporary_folder(
        f"{path.rpartition('/')[0]}/_staging-"
    ) as staging_dir:
        yield f"{staging_dir}/rows"
        storage.move(f"{staging_dir}/rows", path)
