"""Queries for profiling and ingesting raw review data."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import estimates, profiling
from reviewmill.operators.ingest import canonicalize, select_products
from reviewmill.plans.ingest import ingest, ingest_shards
from reviewmill.plans.inspection import inspect
from reviewmill.queries.tables import table, table_path
from reviewmill.sources.shards import audit_shards, read_shards
from reviewmill.sources.workspace import new_scratch_path


def ingest_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish headphone reviews in the canonical schema, with deterministic IDs."""
    catalogue_path = table_path(sf_dir, "product_meta")
    reviews_path = table_path(sf_dir, "raw_reviews")
    return ingest(
        spark, catalogue_path, reviews_path, new_scratch_path(spark, "canonical")
    )


def ingest_from_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid downloaded shards and quarantine corrupt ones."""
    catalogue_path = table_path(sf_dir, "product_meta")
    shards = table(spark, sf_dir, "review_shards")
    return ingest_shards(
        spark, catalogue_path, shards, new_scratch_path(spark, "canonical")
    ).reviews


def shard_readability_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each downloaded shard for a readable Parquet footer and report its metadata."""
    return audit_shards(read_shards(spark, table(spark, sf_dir, "review_shards")))


def inspect_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the review store's columns, size, and row, file and row group counts."""
    return inspect(spark, table_path(sf_dir, "ingested_reviews")).columns


def select_headphone_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select products that pass the headphone category, title and ID filters."""
    return select_products(table(spark, sf_dir, "product_meta"))


def canonicalize_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert raw reviews for all products to the canonical schema."""
    return canonicalize(table(spark, sf_dir, "raw_reviews"))


def product_filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count products and reviews for each combination of product filter results."""
    return profiling.compute_filter_funnel(
        table(spark, sf_dir, "raw_reviews"), table(spark, sf_dir, "product_meta")
    )


def review_attrition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews dropped at each step between the raw and processed tables."""
    return profiling.compute_attrition(
        table(spark, sf_dir, "raw_reviews"), table(spark, sf_dir, "product_meta")
    )


def duplicate_review_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicated raw reviews and how the duplicates differ."""
    return profiling.find_duplicate_reviews(table(spark, sf_dir, "raw_reviews"))


def raw_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and ranges for the required raw review fields."""
    return profiling.profile_fields(table(spark, sf_dir, "raw_reviews"))


def approx_reviewers_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return estimates.estimate_reviewers_per_product(table(spark, sf_dir, "raw_reviews"))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of review text length for each rating."""
    return estimates.compute_length_quantiles(table(spark, sf_dir, "raw_reviews"))


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: products and users that account for at least 0.1% of all reviews."""
    return estimates.find_heavy_hitters(
        table(spark, sf_dir, "raw_reviews"), ["parent_asin", "user_id"]
    )


def approx_vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative vocabulary size by review year."""
    return estimates.estimate_vocabulary_growth(table(spark, sf_dir, "raw_reviews"))
