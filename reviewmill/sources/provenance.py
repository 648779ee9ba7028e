"""Provenance tracking to check whether a published output was built from the current inputs."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.sources.parquet import Source, as_paths
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.storage import Storage


def rows_digest(*columns: str) -> Column:
    """Return an aggregate expression that concatenates the row count and an order-independent hash of the rows."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_sum = F.sum(F.shiftrightunsigned(row_hash, 1).cast("decimal(28)"))
    return F.concat_ws("_", F.count("*"), F.hex((hash_sum % 2**62).cast("long")))


def source_digest(spark: SparkSession, source: Source) -> str:
    """Compute a digest of a DataFrame's rows, or of the source files' paths, sizes and modification times."""
    if not isinstance(source, DataFrame):
        source = (
            spark.read.format("binaryFile")
            .load(as_paths(source), recursiveFileLookup=True)
            .drop("content")
        )
    return source.agg(rows_digest(*source.columns)).first()[0]


def is_up_to_date(storage: Storage, path: str, inputs: list) -> bool:
    """Return whether the output is published and has a provenance marker matching ``inputs``."""
    return PublishedOutput(storage, path).is_published() and storage.exists(
        _get_marker_path(path, inputs)
    )


def write_provenance_marker(storage: Storage, path: str, inputs: list) -> None:
    """Record the inputs of a newly published output. If a run fails before this, the next run rebuilds the output."""
    storage.write_text(_get_marker_path(path, inputs), "")


def _get_marker_path(path: str, inputs: list) -> str:
    return f"{path}/_inputs-{hashlib.sha256(repr(inputs).encode()).hexdigest()}"
