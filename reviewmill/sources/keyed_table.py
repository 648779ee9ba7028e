"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each commit is a folder of inserted and updated rows, published with a single rename. The folder name includes the tag
of the source load or batch, so the data and the commit history are always consistent. The latest row for each key is
the current one. Only one writer at a time is supported.

To limit the number of folders merged on read, commits after the base are periodically compacted into one. The base is
rewritten only once they reach a quarter of its size, so the amortized write cost is proportional to the changes.
A large base is bucketed by key, so reads shuffle only the changed rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmill.bounded import create_local_dataframe
from reviewmill.sources.buckets import is_bucketed, read_bucketed, write_bucketed
from reviewmill.sources.publishing import append_subfolder, stage_subfolder
from reviewmill.sources.storage import Storage, escape_glob

_KEYS_FILE = "_keys"


class KeyedTable:
    """A table with one current row per key. Keys must be non-null and unique within each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._storage = Storage(spark)
        self._schema = schema
        self.keys = list(keys)
        self._snapshot_every = snapshot_every

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Return the keyed table at ``path``, or None if there is none."""
        storage = Storage(spark)
        if not storage.exists(f"{path}/{_KEYS_FILE}"):
            return None
        schema = spark.read.parquet(f"{escape_glob(path)}/commit-*").schema
        return cls(
            spark, path, schema, storage.read_text(f"{path}/{_KEYS_FILE}").splitlines()
        )

    def tags(self) -> list[str]:
        """Return the tags of all commits, oldest first."""
        return [
            name.split("-", 2)[2] for name in self._storage.names(self.path, "commit-*")
        ]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally filtered to the keys in ``only``. Later commits don't affect the result."""
        folders = self._live_folders()
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only, self.keys, "left_semi").select(df.columns)
            )

        base_df = filter_by_keys(
            read_bucketed(
                self._spark, f"{self.path}/{folders[0]}", self._schema, self.keys
            )
        )
        if len(folders) == 1:
            return base_df
        changes_df = filter_by_keys(self._scan(folders[1:]))
        changed_keys_df = changes_df.select(*self.keys)
        if is_bucketed(self._storage, f"{self.path}/{folders[0]}"):
            # Force a sort-merge join: Spark underestimates the size of long keys and would broadcast them on every
            # read, even though the bucketed base needs no shuffle.
            changed_keys_df = changed_keys_df.hint("merge")
        return self._latest(changes_df).unionByName(
            base_df.join(changed_keys_df, self.keys, "left_anti")
        )

    def commit(self, tag: str, df: DataFrame, at_most: int = 0) -> bool:
        """Upsert the rows unless ``tag`` is already committed. Return whether a commit was written.

        For a large first commit, pass an upper bound on the row count as ``at_most`` so it is bucketed immediately.
        """
        committed_tags = self.tags()
        if tag in committed_tags:
            return False
        self._declare_keys()
        self._add_bucketed(
            df, self._commit_folder(len(committed_tags) + 1, tag), at_most
        )
        self._snapshot_if_due()
        return True

    def commit_each(self, tags: Sequence[str], df: DataFrame) -> None:
        """Write rows partitioned by their ``tag`` column in one job, then commit each tag in the given order."""
        self._declare_keys()
        with self._storage.temporary_folder(f"{self.path}/_staging-") as staging_dir:
            rebalanced_df = df.select(*self._schema.names, "tag").hint(
                "rebalance", "tag"
            )
            rebalanced_df.write.partitionBy("tag").parquet(f"{staging_dir}/rows")
            for commit_id, tag in enumerate(tags, len(self.tags()) + 1):
                self._storage.make_folder(f"{staging_dir}/rows/tag={tag}")
                self._storage.move(
                    f"{staging_dir}/rows/tag={tag}", self._commit_folder(commit_id, tag)
                )
        self._snapshot_if_due()

    def _add_bucketed(self, df: DataFrame, path: str, at_most: int) -> None:
        with stage_subfolder(self._storage, path) as staging_path:
            write_bucketed(
                df.select(*self._schema.names), staging_path, self.keys, at_most
            )

    def _declare_keys(self) -> None:
        if not self._storage.exists(f"{self.path}/{_KEYS_FILE}"):
            with self._storage.temporary_folder(
                f"{self.path}/_staging-"
            ) as staging_dir:
                self._storage.write_text(f"{staging_dir}/keys", "\n".join(self.keys))
                self._storage.move(f"{staging_dir}/keys", f"{self.path}/{_KEYS_FILE}")

    def _snapshot_if_due(self) -> None:
        folders = self._live_folders()
        if len(folders) <= self._snapshot_every:
            return
        base_bytes, *change_bytes = (
            self._storage.size(f"{self.path}/{name}") for name in folders
        )
        if 4 * sum(change_bytes) >= base_bytes:
            max_rows = self._scan(folders).count()
            self._add_bucketed(
                self.read(),
                f"{self.path}/snapshot-{_parse_last_commit_id(folders[-1]):09d}",
                max_rows,
            )
        else:
            append_subfolder(
                self._latest(self._scan(folders[1:])),
                f"{self.path}/folded-{_parse_last_commit_id(folders[-1]):09d}",
            )

    def _live_folders(self) -> list[str]:
        """Return the base folder, the latest compacted changes after it, and any subsequent commits."""
        commits = self._storage.names(self.path, "commit-*")
        folders = self._storage.names(self.path, "snapshot-*")[-1:] or commits[:1]
        for candidates in self._storage.names(self.path, "folded-*")[-1:], commits:
            folders += [
                name
                for name in candidates
                if _parse_last_commit_id(name) > _parse_last_commit_id(folders[-1])
            ]
        return folders

    def _commit_folder(self, commit_id: int, tag: str) -> str:
        return f"{self.path}/commit-{commit_id:09d}-{tag}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )
        return df.withColumn(
            "_number",
            F.regexp_extract("_metadata.file_path", r"/[a-z]+-(\d{9})[^/]*/[^/]*$", 1),
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._schema.names), "_number")
        return (
            changes_df.groupBy(*self.keys)
            .agg(latest_row.alias("_latest"))
            .select("_latest.*")
        )


def _parse_last_commit_id(folder: str) -> int:
    """Return the ID of the last commit included in a folder, parsed from its name."""
    return int(folder.split("-")[1])
