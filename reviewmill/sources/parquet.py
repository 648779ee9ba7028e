"""Read and write Parquet datasets and inspect their file footers."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.schemas import conform_to_schema, require_columns
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.sources.storage import Storage

# A job's input: one or more files, folders or globs, or an existing DataFrame.
Source = str | Sequence[str] | DataFrame

_FOOTER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "rows": pa.int64(),
        "row_groups": pa.int64(),
        "columns": pa.list_(pa.string()),
    }
)


def as_paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Read a dataset whose files share one schema, such as a job's output, or the current rows of a keyed table."""
    if isinstance(source, str) and (keyed_table := KeyedTable.find(spark, source)):
        return keyed_table.read()
    return (
        source
        if isinstance(source, DataFrame)
        else spark.read.parquet(*as_paths(source))
    )


def read_external_dataset(
    spark: SparkSession, source: Source, schema: StructType, input_name: str
) -> DataFrame:
    """Read the schema's columns from external files, validating that every file contains all of them.

    Spark infers the schema from a single file and would fill columns missing from other files with nulls.
    """
    df = conform_to_schema(read_dataset(spark, source), schema, input_name)
    if isinstance(source, DataFrame) or (
        isinstance(source, str) and Storage(spark).is_file(source)
    ):
        return df
    missing_columns = F.array_except(F.lit(schema.names), "columns")
    for footer in (
        read_footers(spark, source)
        .where(F.size(missing_columns) > 0)
        .orderBy("path")
        .take(1)
    ):
        require_columns(footer.columns, schema.names, f"{input_name} in {footer.path}")
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_footers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return path, size_bytes, rows, row_groups and columns for each data file. Executors read only the footers."""
    add_package_to_worker_path(spark)
    files_df = spark.read.format("binaryFile").load(as_paths(paths)).select("path")
    return files_df.mapInArrow(_read_footer_batches, from_arrow_schema(_FOOTER_SCHEMA))


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and path."""
    # Arrow requires special characters to be percent-encoded and supports the s3 scheme but not s3a or s3n.
    uri = re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")) if ":/" in path else path
    return pyarrow.fs.FileSystem.from_uri(uri)


def open_arrow_file(path: str) -> pa.NativeFile:
    """Open a file for reading with Arrow, given its Hadoop path string."""
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def _read_footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_read_footer(path) for path in batch["path"].to_pylist()], _FOOTER_SCHEMA
        )


def _read_footer(path: str) -> dict:
    with open_arrow_file(path) as source:
        file = pq.ParquetFile(source)
        return {
            "path": path,
            "size_bytes": source.size(),
            "rows": file.metadata.num_rows,
            "row_groups": file.metadata.num_row_groups,
            "columns": file.schema_arrow.names,
        }
