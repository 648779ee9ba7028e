"""Column and DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.llm.arrays import SLICE_BYTES
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.workspace import enable_checkpoints

# Per-row overhead, so that empty texts still count towards the number of shards.
_ROW_BYTES = 32

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds this limit, so leave headroom for it to still fit in two slices.
BATCH_BYTES = SLICE_BYTES * 7 // 4


def configure_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and limit the Arrow batch size unless it is already set.

    A task holds several off-heap copies of its batch. With Spark's default of 10,000 rows or 64 MB, these copies use
    more executor memory than the processing itself. To save memory, Arrow also shares NumPy's allocator unless another
    is configured: Arrow's own pool would retain freed memory that NumPy cannot reuse.
    """
    add_package_to_worker_path(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can always decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def estimate_num_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards needed to limit each to about ``shard_bytes`` of text."""
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) // shard_bytes + 1


def hash_shard_id(num_shards: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic shard id, so a retried task partitions its rows the same way."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark has no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()
