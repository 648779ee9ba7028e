"""Summarize and preview a stored dataset."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewmill.functions.measures import total
from reviewmill.sources.parquet import read_footers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InspectionResult:
    """A schema summary (one row per column, with dataset totals) and the dataset's first rows."""

    columns: DataFrame
    head: list[Row]


def inspect(spark: SparkSession, path: str, head_rows: int = 5) -> InspectionResult:
    """Summarize a Parquet file or directory from its footer metadata, without a full scan."""
    dataset = spark.read.parquet(path)
    head = dataset.take(head_rows)
    log.info(
        "First rows of %s:\n%s", path, "\n".join(map(str, head)) or "There are no rows."
    )

    fields = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (name, data_type) in enumerate(dataset.dtypes, 1)
    ]
    totals = read_footers(spark, path).agg(
        total("rows").alias("total_rows"),
        F.count("*").alias("files"),
        total("row_groups").alias("row_groups"),
        (total("size_bytes") / 2**20).alias("size_mb"),
    )
    return InspectionResult(totals.select(F.inline(F.array(*fields)), "*"), head)
