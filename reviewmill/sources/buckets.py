"""Parquet folders bucketed by key, so a join on that key shuffles only the other side.

Spark reads bucketing metadata only from its catalog, so a folder is temporarily registered as an external table
while it is written or its scan is planned. Other readers see a plain Parquet folder.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewmill.sources.storage import Storage

MAX_BUCKET_ROWS_CONF_KEY = "spark.reviewmill.maxBucketRows"
_DEFAULT_MAX_BUCKET_ROWS = 500_000
_BUCKET_COUNT_FILE = "_key_buckets"


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], max_rows: int
) -> None:
    """Write rows with unique keys to a new path, skipping bucketing if they would fit in one bucket.

    ``max_rows`` is an upper bound on the row count, used to choose the number of buckets.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    required_buckets = ceil(
        max_rows
        / int(spark.conf.get(MAX_BUCKET_ROWS_CONF_KEY, str(_DEFAULT_MAX_BUCKET_ROWS)))
    )
    if required_buckets <= 1:
        df.write.parquet(path)
        return
    # Downstream joins run one task per bucket, so use at least as many buckets as shuffle partitions.
    num_buckets = max(
        required_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with _temporary_table_name(spark) as table_name:
        writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", path=storage.qualify(path))
    storage.write_text(f"{path}/{_BUCKET_COUNT_FILE}", str(num_buckets))


def is_bucketed(storage: Storage, path: str) -> bool:
    return storage.exists(f"{path}/{_BUCKET_COUNT_FILE}")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Read a folder, exposing any bucketing to the optimizer. ``keys`` must match those given to ``write_bucketed``."""
    storage = Storage(spark)
    if not is_bucketed(storage, path):
        return spark.read.schema(schema).parquet(path)
    num_buckets = int(storage.read_text(f"{path}/{_BUCKET_COUNT_FILE}"))
    table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY (`{'`, `'.join(keys)}`) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :path",
            {"path": storage.qualify(path)},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames remain valid."""
    table_name = f"reviewmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
