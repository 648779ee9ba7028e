"""Queries for review preprocessing and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.functions.outcomes import has_status, is_complaint
from reviewmill.labels import LABELED
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.history import HISTORY_COLUMNS, add_product_history
from reviewmill.operators.preprocess import clean_reviews
from reviewmill.operators.updates import summarize_loads, flag_new_reviews
from reviewmill.plans.preprocess import publish_processed
from reviewmill.plans.updates import (
    apply_loads,
    publish_month_partitions,
    init_processed,
    init_store,
    update_month_partitions,
    update_processed,
)
from reviewmill.queries.tables import load_current_rules, table, table_path
from reviewmill.sources.workspace import new_scratch_path


def preprocess_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate, clean and publish ingested reviews with time, text and product history features."""
    return publish_processed(
        spark,
        table_path(sf_dir, "ingested_reviews"),
        new_scratch_path(spark, "processed"),
    )


def dedupe_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate ingested reviews, keeping the version with the most helpful votes."""
    return deduplicate(table(spark, sf_dir, "ingested_reviews"))


def clean_review_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean raw reviews, drop those without usable text, and add length and date columns."""
    return clean_reviews(table(spark, sf_dir, "raw_reviews"), "text").select(
        "parent_asin",
        "user_id",
        "timestamp",
        "cleaned_review_text",
        "review_length_chars",
        "review_word_count",
        "review_datetime",
        "review_date",
    )


def product_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the product's prior review count and mean rating to each raw review."""
    raw_reviews = table(spark, sf_dir, "raw_reviews").withColumnRenamed(
        "parent_asin", "product_id"
    )
    return add_product_history(
        raw_reviews.select("product_id", "user_id", "timestamp", "rating")
    )


def upsert_review_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all daily loads into the deduplicated store and return each review with its change type."""
    store, updates = _load_store_and_updates(spark, sf_dir)
    output_path = new_scratch_path(spark, "store")
    init_store(spark, store, output_path)
    return apply_loads(spark, updates, output_path)


def incremental_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the processed table from the review store, then apply updates incrementally."""
    store, updates = _load_store_and_updates(spark, sf_dir)
    output_path = new_scratch_path(spark, "processed")
    init_processed(spark, store, output_path)
    refreshed = update_processed(spark, store, updates, output_path).select(
        "review_id",
        "product_id",
        "cleaned_review_text",
        "rating",
        "timestamp",
        "helpful_votes",
        *HISTORY_COLUMNS
    )
    return flag_new_reviews(refreshed, store, updates)


def refresh_labeled_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the labeled table and summarize its monthly partitions, flagging those that were rewritten."""
    store, updates = _load_store_and_updates(spark, sf_dir)
    rules = load_current_rules(spark, sf_dir)
    output_path = new_scratch_path(spark, "months")
    publish_month_partitions(spark, store, output_path, rules)
    return (
        update_month_partitions(spark, store, updates, output_path, rules)
        .groupBy("review_month")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(has_status(LABELED)).alias("labeled"),
            F.count_if(is_complaint()).alias("complaints"),
            F.bool_or("rewritten").alias("rewritten"),
        )
    )


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, previously seen, late-arriving and undated reviews in each load."""
    return summarize_loads(*_load_store_and_updates(spark, sf_dir))


def _load_store_and_updates(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, sf_dir, "ingested_reviews"), table(
        spark, sf_dir, "review_updates"
    )
