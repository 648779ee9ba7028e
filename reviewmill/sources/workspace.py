"""Persist intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewmill.session import is_local_mode
from reviewmill.sources.parquet import write_table
from reviewmill.sources.storage import Storage

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewmill-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure that ``checkpoint()`` writes to the shared directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    scratch_dir = Storage(spark).session_folder(f"{get_shared_dir(spark)}/reviewmill-")
    return f"{scratch_dir}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the shared directory until the application exits."""
    return write_table(frame, new_scratch_path(frame.sparkSession, "table"))


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the context exits."""
    spark = frame.sparkSession
    with Storage(spark).temporary_folder(
        f"{get_shared_dir(spark)}/reviewmill-"
    ) as temp_dir:
        yield write_table(frame, f"{temp_dir}/table")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk, and unpersist it when the context exits, even on error."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
