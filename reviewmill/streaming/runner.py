"""Sources and sinks for streaming queries over incoming Parquet files.

Each query stores its checkpoint inside its output directory, so the two are always moved or deleted together, and
restarting a job with the same output path resumes it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewmill.schemas import require_columns
from reviewmill.session import is_local_mode, add_package_to_worker_path
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.sources.parquet import open_arrow_file
from reviewmill.sources.publishing import append_subfolder
from reviewmill.sources.storage import Storage, escape_glob

_BATCH_ID_PROPERTY = "streaming.sql.batchId"

# State grows with the data, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. Without an interval, the query processes available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Stream Parquet data from a file, directory or glob, adding each row's micro-batch ID as batch_id.

    Spark would normally fill a file's missing columns with nulls. Here the batch fails before committing anything,
    with an error that names the file. Restarting the query after fixing the file reprocesses that batch.
    """
    add_package_to_worker_path(spark)
    required_cols = schema.names

    @F.arrow_udf("long")
    def validate_and_get_batch_id(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        validated_paths = set()
        for chunk in paths:
            for file_path in {
                *map(unquote, chunk.unique().to_pylist())
            } - validated_paths:
                with open_arrow_file(file_path) as source:
                    require_columns(
                        pq.read_schema(source).names, required_cols, file_path
                    )
                validated_paths.add(file_path)
            yield pa.repeat(batch_id, len(chunk))

    if Storage(spark).is_file(path):
        # The file source accepts a single file only as a glob pattern.
        parent_dir, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # The default maxFileAge would skip files modified more than a week before the newest file.
    options = {"maxFilesPerTrigger": trigger.files_per_batch, "maxFileAge": "36500d"}
    stream_df = spark.readStream.schema(schema).options(**options).parquet(path)
    # A nondeterministic filter stops Spark from pruning the validation or pushing null-dropping filters below it.
    return stream_df.withColumn(
        "batch_id",
        validate_and_get_batch_id.asNondeterministic()("_metadata.file_path"),
    ).filter("batch_id >= 0")


def append_rows(
    stream_df: DataFrame, output_path: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", output_path),
        output_path,
        trigger,
    )


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_path: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Apply a batch-only transformation to each micro-batch and write it to its own subdirectory exactly once."""
    storage = Storage(stream_df.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{output_path}/batch={batch_id}"
        if not storage.exists(batch_path):
            append_subfolder(transform(batch_df), batch_path)

    return _start_query(
        stream_df.writeStream.foreachBatch(write_batch), output_path, trigger
    )


def upsert_stream(
    stream_df: DataFrame,
    output_mode: str,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Add batch_id to each micro-batch, apply ``transform`` and upsert the result. Replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(
            f"batch_{batch_id}",
            transform(batch_df.withColumn("batch_id", F.lit(batch_id))),
        ):
            # Force evaluation: the state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    with _default_state_store_conf(stream_df.sparkSession):
        return _start_query(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(upsert_batch),
            table.path,
            trigger,
        )


@contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies when it starts."""
    defaults = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and the default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, output_path: str, trigger: TriggerConfig
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger_options)
        .start()
    )
