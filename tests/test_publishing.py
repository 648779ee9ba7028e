from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.schemas import struct
from reviewmill.sources.buckets import MAX_BUCKET_ROWS_CONF_KEY
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.sources.publishing import PublishedOutput, publish
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import cached, materialize, get_shared_dir
from tests.compare import assert_same_rows, get_final_plan


class SimulatedCrash(BaseException):
    pass


class CrashingStorage(Storage):
    """Storage that simulates a killed process by failing every move after the first `moves` calls."""

    def __init__(self, spark, moves):
        super().__init__(spark)
        self.moves = moves

    def move(self, source, target):
        if not self.moves:
            raise SimulatedCrash
        self.moves -= 1
        super().move(source, target)


def publish_text(storage, path, text):
    with PublishedOutput(storage, str(path)).replacing() as staging_dir:
        storage.write_text(f"{staging_dir}/data", text)


def names(directory):
    return sorted(path.name for path in directory.iterdir())


def retired(directory):
    return sorted(
        path.read_text() for path in (directory / "out.retired").rglob("data")
    )


def test_publish_archives_previous_version(spark, tmp_path):
    for version in ("old", "new"):
        publish_text(Storage(spark), tmp_path / "out", version)
    assert (tmp_path / "out/data").read_text() == "new"
    assert names(tmp_path) == ["out", "out.retired"]
    assert retired(tmp_path) == ["old"]


def test_failed_write_keeps_previous_version_and_cleans_up_staging(spark, tmp_path):
    path = str(tmp_path / "out")
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(100).withColumn(
                "check", F.assert_true(F.col("id") < 99, "disk full").cast("int")
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert names(tmp_path) == ["out"]


def test_failed_swap_rolls_back_to_previous_version(spark, tmp_path):
    class FailingSwapStorage(Storage):
        def move(self, source, target):
            if ".staging-" in source:
                raise OSError("refused")
            super().move(source, target)

    publish_text(Storage(spark), tmp_path / "out", "old")
    with pytest.raises(OSError, match="refused"):
        publish_text(FailingSwapStorage(spark), tmp_path / "out", "new")
    assert (tmp_path / "out/data").read_text() == "old"
    assert names(tmp_path) == ["out"]


@pytest.mark.parametrize(("moves", "survivor"), [(0, "old"), (1, "old"), (2, "new")])
def test_crash_at_any_step_leaves_one_complete_version(
    spark, tmp_path, moves, survivor
):
    publish_text(Storage(spark), tmp_path / "out", "old")
    with pytest.raises(SimulatedCrash):
        publish_text(CrashingStorage(spark, moves), tmp_path / "out", "new")
    assert PublishedOutput(Storage(spark), str(tmp_path / "out")).is_published()
    assert (tmp_path / "out/data").read_text() == survivor
    assert set(names(tmp_path)) <= {"out", "out.retired"}


def test_orphaned_staging_data_is_never_published(spark, tmp_path):
    storage = Storage(spark)
    storage.write_text(f"{tmp_path}/out.staging-1/new/data", "half")
    storage.write_text(f"{tmp_path}/outer.staging-1/new/data", "someone else's")
    publish_text(storage, tmp_path / "out", "new")
    assert (tmp_path / "out/data").read_text() == "new"
    assert names(tmp_path) == ["out", "out.retired", "outer.staging-1"]
    assert retired(tmp_path) == ["half"]


@pytest.mark.parametrize("moves", range(8))
def test_partition_overwrite_is_atomic_per_partition_on_crash(spark, tmp_path, moves):
    storage, path = Storage(spark), f"{tmp_path}/out"
    for partition in ("k=1", "k=2", "k=emptied", "k=untouched"):
        storage.write_text(f"{path}/{partition}/data", "old")

    def overwrite_partitions(output_storage):
        with PublishedOutput(output_storage, path).replacing_partitions(
            ["k=1", "k=2", "k=added", "k=emptied"]
        ) as staging_dir:
            for partition in ("k=1", "k=2", "k=added"):
                storage.write_text(f"{staging_dir}/{partition}/data", "new")

    def read_partitions():
        return {
            directory.name: (directory / "data").read_text()
            for directory in (tmp_path / "out").iterdir()
        }

    with pytest.raises(SimulatedCrash):
        overwrite_partitions(CrashingStorage(spark, moves))
    PublishedOutput(storage, path).recover()
    assert read_partitions().keys() >= {"k=1", "k=2", "k=untouched"}
    overwrite_partitions(storage)
    assert read_partitions() == {
        "k=1": "new",
        "k=2": "new",
        "k=added": "new",
        "k=untouched": "old",
    }


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), cached(spark.range(5)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


KEY_VALUE_SCHEMA = struct(key="string", value="long")


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every)
    expected = {}
    assert_same_rows(table.read(), [])
    for i, keys in enumerate(["abc", "b", "", "bd", "ae"]):
        assert table.commit(
            f"load-{9 - i}",
            create_local_dataframe(spark, [(key, i) for key in keys], KEY_VALUE_SCHEMA),
        )
        expected |= dict.fromkeys(keys, i)
        assert_same_rows(table.read(), expected.items())
    assert not table.commit(
        "load-8", create_local_dataframe(spark, [("b", 99)], KEY_VALUE_SCHEMA)
    )
    assert_same_rows(table.read(), expected.items())
    assert table.tags() == [f"load-{i}" for i in range(9, 4, -1)]


def test_small_commits_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    table.commit(
        "base", spark.range(5000).selectExpr("md5(string(id)) AS key", "id AS value")
    )
    for i in range(4):
        table.commit(
            f"load-{i}",
            create_local_dataframe(
                spark, [("changing", -i), (f"new{i}", -9)], KEY_VALUE_SCHEMA
            ),
        )
    assert list(tmp_path.glob("folded-*")) and not list(tmp_path.glob("snapshot-*"))
    assert_same_rows(
        table.read().filter("value < 0"),
        [("changing", -3), *((f"new{n}", -9) for n in range(4))],
    )


@pytest.mark.parametrize("base", ["first commit", "snapshot"])
def test_large_keyed_table_read_does_not_shuffle_base(spark, tmp_path, configure, base):
    configure(
        {MAX_BUCKET_ROWS_CONF_KEY: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    path = f"{tmp_path}/it's 100% a store"
    table = KeyedTable(spark, path, KEY_VALUE_SCHEMA, ["key"], snapshot_every=2)
    base_df = spark.range(500).selectExpr("string(id) AS key", "id AS value")
    if base == "snapshot":
        for part in range(3):
            table.commit(f"part-{part}", base_df.filter(f"value % 3 = {part}"))
    else:
        table.commit("base", base_df, at_most=500)
    table.commit(
        "load",
        create_local_dataframe(spark, [("0", -1), ("new", -2)], KEY_VALUE_SCHEMA),
    )

    current_df = KeyedTable.find(spark.newSession(), path).read()
    assert_same_rows(
        current_df, [("0", -1), ("new", -2), *((str(i), i) for i in range(1, 500))]
    )
    join_to_scan_plan, _, scan = (
        get_final_plan(table.read()).partition("SortMergeJoin")[2].partition("FileScan")
    )
    assert (
        "Exchange" not in join_to_scan_plan and "Bucketed: true" in scan.splitlines()[0]
    )
    assert not spark.sql("SHOW TABLES LIKE 'reviewmill_*'").collect()


def test_logged_archive_size_matches_size_on_disk(spark, tmp_path, caplog):
    caplog.set_level("INFO", "reviewmill")
    for version in ("first", "second", "third"):
        publish_text(Storage(spark), tmp_path / "out", version)
    archive_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out.retired").rglob("data")
    )
    assert (
        retired(tmp_path) == ["first", "second"]
        and f"2 folders with {archive_bytes} bytes" in caplog.messages[-1]
    )
