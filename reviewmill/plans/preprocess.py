"""Preprocessing job: build the processed table from canonical reviews."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators.preprocess import preprocess
from reviewmill.sources.parquet import Source, read_dataset
from reviewmill.sources.publishing import publish


def publish_processed(spark: SparkSession, canonical: Source, output: str) -> DataFrame:
    """Publish the deduplicated, cleaned reviews with their features, and return the published table."""
    return publish(preprocess(read_dataset(spark, canonical)), output)
