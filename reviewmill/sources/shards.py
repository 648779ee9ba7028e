"""Read and validate downloaded review shards, which may be missing, truncated or corrupt.

Spark's native reader either fails on such files or silently returns only their first rows. Here, tasks open the shards
directly and emit a validation result for each, with a reason if it is invalid. A shards DataFrame has a shard_path
column and, if the files were delivered inside a table, their bytes in ``content``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reviewmill.bounded import create_local_dataframe
from reviewmill.errors import DataError
from reviewmill.schemas import RAW_REVIEW_SCHEMA, require_columns
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.parquet import (
    Source,
    as_paths,
    resolve_arrow_path,
    open_arrow_file,
)
from reviewmill.sources.storage import Storage, escape_glob

_RAW_REVIEW_ARROW_SCHEMA = to_arrow_schema(RAW_REVIEW_SCHEMA)
_VALIDATION_RESULT_SCHEMA = pa.schema(
    {"shard_path": pa.string(), "shard_key": pa.binary(), "reason": pa.string()}
)
_ROW_GROUP_SCHEMA = _VALIDATION_RESULT_SCHEMA.append(pa.field("row_group", pa.int32()))
_DECODED_SCHEMA = pa.unify_schemas(
    [
        _VALIDATION_RESULT_SCHEMA,
        pa.schema({"is_verdict": pa.bool_()}),
        _RAW_REVIEW_ARROW_SCHEMA,
    ]
)
_AUDIT_SCHEMA = pa.schema(
    {
        "shard_path": pa.string(),
        "size_bytes": pa.int64(),
        "readable": pa.bool_(),
        "num_rows": pa.int64(),
        "num_row_groups": pa.int32(),
        "missing_columns": pa.list_(pa.string()),
    }
)

# Exceptions that Arrow raises for missing or corrupt files.
_SHARD_READ_ERRORS = (pa.ArrowException, OSError, ValueError)

_FILES_PER_TASK = 8
_ROWS_PER_BATCH = 10_000

Opener = Callable[[], pa.NativeFile]


def read_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Return a shards DataFrame partitioned across tasks. A path that matches no file counts as one missing shard."""
    parallelism = spark.sparkContext.defaultParallelism
    if isinstance(source, DataFrame):
        df = source.select("shard_path", "content")
        # Shuffle file contents only if the input is too small for the scan to spread it across all cores.
        return (
            df.repartition(parallelism, "shard_path")
            if df.rdd.getNumPartitions() <= parallelism
            else df
        )
    storage = Storage(spark)
    files = sorted(
        {
            file
            for path in as_paths(source)
            for file in storage.data_files(path) or [path]
        }
    )
    num_partitions = max(parallelism, len(files) // _FILES_PER_TASK)
    return create_local_dataframe(
        spark, [[file] for file in files], "shard_path string"
    ).repartition(num_partitions, "shard_path")


def add_shard_key(shards_df: DataFrame) -> DataFrame:
    """Add a shard_key that hashes each shard's path with its content, or with its file size and modification time."""
    add_package_to_worker_path(shards_df.sparkSession)

    @F.arrow_udf("string")
    def get_file_version(paths: pa.Array) -> pa.Array:
        file_infos = (
            fs.get_file_info(fs_path)
            for fs, fs_path in map(resolve_arrow_path, paths.to_pylist())
        )
        return pa.array(
            [f"{info.size} {info.mtime_ns}" for info in file_infos], pa.string()
        )

    version = (
        F.sha2("content", 256)
        if "content" in shards_df.columns
        else get_file_version("shard_path")
    )
    return shards_df.withColumn(
        "shard_key", F.unhex(F.sha2(F.concat_ws(" ", "shard_path", version), 256))
    )


def audit_shards(shards_df: DataFrame) -> DataFrame:
    """Report whether each shard's Parquet footer is readable, along with its metadata."""
    add_package_to_worker_path(shards_df.sparkSession)
    return shards_df.mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA))


def decode_shards(shards_df: DataFrame) -> DataFrame:
    """Decode each shard once into raw reviews and one validation result (``is_verdict``) row. Requires shard_key.

    Corruption may be detected after some reviews have been emitted, so callers should keep only reviews from shards
    whose validation result has a null reason.
    """
    add_package_to_worker_path(shards_df.sparkSession)
    return shards_df.mapInArrow(_decode_batches, from_arrow_schema(_DECODED_SCHEMA))


def validate_files(shards_df: DataFrame) -> DataFrame:
    """Validate shard files in parallel by row group. Return only ``is_verdict`` rows, as in ``decode_shards``."""
    spark = shards_df.sparkSession
    add_package_to_worker_path(spark)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shards_df.count() // _FILES_PER_TASK
    )
    schema = from_arrow_schema(_ROW_GROUP_SCHEMA)
    results_df = (
        shards_df.mapInArrow(_list_row_groups, schema)
        .repartition(num_partitions, "shard_path", "row_group")
        .mapInArrow(_validate_row_groups, schema)
        .groupBy("shard_path", "shard_key")
        .agg(F.min("reason").alias("reason"), F.lit(True).alias("is_verdict"))
    )
    return results_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in RAW_REVIEW_SCHEMA}
    )


def read_validated_files(valid_shards_df: DataFrame) -> DataFrame:
    """Read raw reviews and their shard_path from files that passed ``validate_files``, using Spark's native reader.

    The reader requires a list of files, so their paths, but no other data, are collected to the driver.
    """
    spark = valid_shards_df.sparkSession
    files = [
        escape_glob(path)
        for path in valid_shards_df.select("shard_path").toArrow()[0].to_pylist()
    ]
    if not files:
        return create_local_dataframe(spark, [], RAW_REVIEW_SCHEMA).withColumn(
            "shard_path", F.lit(None).cast("string")
        )
    reviews_df = (
        spark.read.schema(RAW_REVIEW_SCHEMA)
        .options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        .parquet(*files)
    )
    # Spark returns the path as a URI with literal plus signs. Escape them so they aren't decoded as spaces.
    return reviews_df.withColumn(
        "shard_path",
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))),
    )


def _iter_shards(batch: pa.RecordBatch) -> Iterator[tuple[str, Opener]]:
    for index, path in enumerate(batch["shard_path"].to_pylist()):
        has_content = "content" in batch.column_names
        yield path, (
            partial(_open_content, batch["content"][index])
            if has_content
            else partial(open_arrow_file, path)
        )


def _open_content(content: pa.BinaryScalar) -> pa.NativeFile:
    if not content.is_valid:
        raise FileNotFoundError("The file is missing")
    return pa.BufferReader(content.as_buffer())


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_audit_shard(*shard) for shard in _iter_shards(batch)], _AUDIT_SCHEMA
        )


def _audit_shard(path: str, open_shard: Opener) -> dict:
    audit = {"shard_path": path}
    try:
        with open_shard() as source:
            audit["size_bytes"] = source.size()
            file = pq.ParquetFile(source)
            missing = sorted(
                set(_RAW_REVIEW_ARROW_SCHEMA.names) - set(file.schema_arrow.names)
            )
    except _SHARD_READ_ERRORS:
        return audit | {"readable": False}
    footer = {
        "num_rows": file.metadata.num_rows,
        "num_row_groups": file.num_row_groups,
        "missing_columns": missing,
    }
    return audit | footer | {"readable": True}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = (
        pair
        for batch in batches
        for pair in zip(_iter_shards(batch), batch["shard_key"], strict=True)
    )
    tables = (
        table for shard, key in shards for table in _decode_shard(*shard, key.as_py())
    )
    for group in _group_small_tables(tables):
        combined = pa.concat_tables(
            [_DECODED_SCHEMA.empty_table(), *group], promote_options="default"
        )
        yield from combined.combine_chunks().to_batches()


def _group_small_tables(tables: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    """Buffer tables into groups of at least ``_ROWS_PER_BATCH`` rows. The last group may be smaller or empty."""
    group, num_rows = [], 0
    for table in tables:
        group.append(table)
        num_rows += len(table)
        if num_rows >= _ROWS_PER_BATCH:
            yield group
            group, num_rows = [], 0
    yield group


def _decode_shard(path: str, open_shard: Opener, key: bytes) -> Iterator[pa.Table]:
    """Yield a shard's reviews up to the first read error, if any, followed by its validation result."""
    result = {"shard_path": path, "shard_key": key}
    try:
        _validate_file_extension(path)
        with open_shard() as source:
            file = _open_validated_parquet(source)
            for reviews in _read_row_groups(file, range(file.num_row_groups)):
                reviews_with_path = reviews.append_column(
                    "shard_path", pa.repeat(path, len(reviews))
                )
                yield reviews_with_path.append_column(
                    "shard_key", pa.repeat(key, len(reviews))
                )
    except _SHARD_READ_ERRORS as error:
        result["reason"] = _format_error(error)
    yield pa.Table.from_pylist([result], _VALIDATION_RESULT_SCHEMA).append_column(
        "is_verdict", [[True]]
    )


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per file, with a reason if its name or footer is invalid, plus one per row group of valid files."""
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        try:
            _validate_file_extension(shard["shard_path"])
            with open_arrow_file(shard["shard_path"]) as source:
                file = _open_validated_parquet(source)
                _validate_spark_compatibility(shard["shard_path"], file)
            rows = [
                shard,
                *(shard | {"row_group": index} for index in range(file.num_row_groups)),
            ]
        except _SHARD_READ_ERRORS as error:
            rows = [shard | {"reason": _format_error(error)}]
        yield pa.RecordBatch.from_pylist(rows, _ROW_GROUP_SCHEMA)


def _validate_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            entry if entry["row_group"] is None else _validate_row_group(entry)
            for entry in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _ROW_GROUP_SCHEMA)


def _validate_row_group(entry: dict) -> dict:
    try:
        with open_arrow_file(entry["shard_path"]) as source:
            for _ in _read_row_groups(pq.ParquetFile(source), [entry["row_group"]]):
                pass
    except _SHARD_READ_ERRORS as error:
        return entry | {
            "reason": f"Row group {entry['row_group']}: {_format_error(error)}"
        }
    return entry


def _read_row_groups(
    file: pq.ParquetFile, row_group_indices: Iterable[int]
) -> Iterator[pa.Table]:
    for index in row_group_indices:
        rows_read = 0
        expected_rows = file.metadata.row_group(index).num_rows
        for batch in file.iter_batches(_ROWS_PER_BATCH, [index], use_threads=False):
            batch.validate(full=True)
            rows_read += len(batch)
            yield pa.table(batch).select(_RAW_REVIEW_ARROW_SCHEMA.names).cast(
                _RAW_REVIEW_ARROW_SCHEMA
            )
        if rows_read != expected_rows:
            raise DataError(f"Only {rows_read} of {expected_rows} rows can be read")


def _format_error(error: Exception) -> str:
    return str(error).strip() or type(error).__name__


def _validate_file_extension(path: str) -> None:
    if not path.endswith(".parquet"):
        raise DataError(
            "The name doesn't end in .parquet, so the download may be unfinished"
        )


def _open_validated_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    file = pq.ParquetFile(source)
    _validate_schema(file.schema_arrow)
    num_rows = sum(
        file.metadata.row_group(index).num_rows for index in range(file.num_row_groups)
    )
    if num_rows != file.metadata.num_rows:
        raise DataError(
            f"The row groups hold {num_rows} of {file.metadata.num_rows} rows"
        )
    return file


def _validate_spark_compatibility(path: str, file: pq.ParquetFile) -> None:
    """Reject otherwise valid Parquet files that Spark's reader would skip or fail to read."""
    if path.rpartition("/")[2].startswith(("_", ".")):
        raise DataError("Spark passes over files whose names begin with _ or a dot")
    lowercase_names = [name.lower() for name in file.schema_arrow.names]
    if ambiguous := [
        name
        for name in _RAW_REVIEW_ARROW_SCHEMA.names
        if lowercase_names.count(name) > 1
    ]:
        raise DataError(f"Columns differ only in case: {', '.join(ambiguous)}")
    row_groups = map(file.metadata.row_group, range(file.num_row_groups))
    if any(
        group.column(index).compression == "BROTLI"
        for group in row_groups
        for index in range(group.num_columns)
    ):
        raise DataError("Spark has no codec for Brotli")


def _validate_schema(schema: pa.Schema) -> None:
    require_columns(schema.names, _RAW_REVIEW_ARROW_SCHEMA.names, "the file")
    for field in _RAW_REVIEW_ARROW_SCHEMA:
        types = [
            _normalize_arrow_type(schema.field(index).type)
            for index in schema.get_all_field_indices(field.name)
        ]
        if types != [field.type]:
            raise DataError(f"Column {field.name} must occur once, as {field.type}")


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    """Return a column's logical type, ignoring any dictionary encoding or string layout recorded by the writer."""
    if pa.types.is_dictionary(data_type):
        return _normalize_arrow_type(data_type.value_type)
    return (
        pa.string() if data_type in (pa.large_string(), pa.string_view()) else data_type
    )
