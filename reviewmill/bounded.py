"""Helpers for collecting size-limited results to the driver and creating small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.errors import DataError

MAX_COLLECTED_ROWS = 10_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as one row per class. Raise ``DataError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise DataError(f"Expected at most {limit:,} {description}")
    return rows


def count_by(
    df: DataFrame, *keys: Column | str, limit: int = MAX_COLLECTED_ROWS
) -> dict:
    """Return row counts per low-cardinality key in descending order. Multiple grouping columns produce tuple keys."""
    rows = collect_bounded(df.groupBy(*keys).count(), "groups in a report", limit)
    return {
        row[0] if len(keys) == 1 else row[:-1]: row[-1]
        for row in sorted(rows, key=lambda row: -row[-1])
    }


def count_largest_groups(
    df: DataFrame, *keys: str, top_n: int = 50
) -> dict[tuple, int]:
    """Return row counts of the ``top_n`` largest groups for logging. Safe for high-cardinality keys."""
    return {
        row[:-1]: row[-1]
        for row in df.groupBy(*keys).count().orderBy(F.desc("count"), *keys).take(top_n)
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives Spark exact size statistics and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
