"""Streaming queries that process all available files in a table and return the output."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans.scoring import publish_model
from reviewmill.queries.tables import load_current_rules, table_path
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA
from reviewmill.sources.workspace import new_scratch_path
from reviewmill.streaming import rows, tables


def stream_ingest_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest headphone reviews as raw files arrive."""
    catalogue_path = table_path(sf_dir, "product_meta")
    reviews_path = table_path(sf_dir, "raw_reviews")
    output_path = new_scratch_path(spark, "canonical")
    rows.start_ingest_stream(
        spark, catalogue_path, reviews_path, output_path
    ).awaitTermination()
    return spark.read.schema(CANONICAL_REVIEW_SCHEMA).parquet(output_path)


def stream_label_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and weakly label updates as they are loaded."""
    updates_path = table_path(sf_dir, "review_updates")
    output_path = new_scratch_path(spark, "labeled")
    rows.start_labeling_stream(
        spark, updates_path, output_path, load_current_rules(spark, sf_dir)
    ).awaitTermination()
    return spark.read.schema(rows.LABELED_UPDATE_SCHEMA).parquet(output_path)


def stream_score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify updates with the saved baseline model as they are loaded."""
    model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "scored")
    publish_model(spark, table_path(sf_dir, "training_reviews"), model_path)
    rows.start_scoring_stream(
        spark, table_path(sf_dir, "review_updates"), model_path, output_path
    ).awaitTermination()
    return (
        spark.read.schema(rows.SCORED_UPDATE_SCHEMA).parquet(output_path).drop("batch")
    )


def stream_dedupe_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate reviews as they arrive, keeping the version with the most helpful votes."""
    output_path = new_scratch_path(spark, "best_reviews")
    tables.track_best_reviews(
        spark, table_path(sf_dir, "ingested_reviews"), output_path
    ).awaitTermination()
    return tables.get_best_reviews_table(spark, output_path).read()


def stream_daily_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain exact daily counts per labeling outcome, accounting for late-arriving and duplicate rows."""
    reviews_path = table_path(sf_dir, "ingested_reviews")
    output_path = new_scratch_path(spark, "daily_labels")
    tables.track_daily_labels(
        spark, reviews_path, output_path, load_current_rules(spark, sf_dir)
    ).awaitTermination()
    return tables.get_daily_labels_table(spark, output_path).read()


def stream_product_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each product's running review count and mean rating."""
    output_path = new_scratch_path(spark, "product_ratings")
    tables.track_product_ratings(
        spark, table_path(sf_dir, "raw_reviews"), output_path
    ).awaitTermination()
    return tables.get_product_ratings_table(spark, output_path).read()


def stream_sheet_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the precision of each weak label as issued and returned annotation sheets arrive."""
    returned_path = table_path(sf_dir, "human_labels")
    issued_path = table_path(sf_dir, "sheet_metadata")
    output_path = new_scratch_path(spark, "sheet_agreement")
    tables.track_sheet_agreement(
        spark, returned_path, issued_path, output_path
    ).awaitTermination()
    return tables.get_sheet_agreement_table(spark, output_path).read()
