"""Queries that analyze weak labels by product, seller and category."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import complaints
from reviewmill.operators.history import add_product_history
from reviewmill.operators.ingest import canonicalize
from reviewmill.operators.labeling import label_corpus
from reviewmill.queries.tables import load_current_rules, load_labeled_store, table


def product_complaint_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize review counts, average rating and complaint types per product."""
    return complaints.profile_products(load_labeled_store(spark, sf_dir, "product_id"))


def worst_products_per_complaint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by complaint rate for each complaint type."""
    return complaints.top_products_by_complaint_rate(
        load_labeled_store(spark, sf_dir, "product_id")
    )


def most_helpful_complaints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three reviews by helpful votes for each product and complaint type."""
    columns = ("product_id", "helpful_votes", "review_date", "cleaned_review_text")
    return complaints.most_helpful_reviews(load_labeled_store(spark, sf_dir, *columns))


def monthly_label_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each weak label's monthly share of reviews."""
    rules = load_current_rules(spark, sf_dir)
    labeled = label_corpus(
        table(spark, sf_dir, "ingested_reviews"), rules, "review_date"
    )
    return complaints.label_trend(labeled, rules.labels)


def complaint_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find months in which a product's complaint rate is at least twice its historical rate."""
    return complaints.detect_complaint_spikes(
        load_labeled_store(spark, sf_dir, "product_id", "review_date")
    )


def store_complaint_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare sellers by the ratings and complaint rates of their headphones."""
    return complaints.score_stores(
        load_labeled_store(spark, sf_dir, "product_id"),
        table(spark, sf_dir, "product_meta"),
    )


def category_complaint_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the complaint rate per category from the raw reviews of all products."""
    canonical = canonicalize(
        table(spark, sf_dir, "raw_reviews").dropna(subset=["parent_asin"])
    )
    labeled = label_corpus(canonical, load_current_rules(spark, sf_dir), "product_id")
    return complaints.score_categories(labeled, table(spark, sf_dir, "product_meta"))


def label_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize rating, length and product history by labeling outcome and verified purchase status."""
    columns = (
        "product_id",
        "timestamp",
        "verified_purchase",
        "review_length_chars",
        "review_word_count",
    )
    store = table(spark, sf_dir, "ingested_reviews")
    labeled = label_corpus(store, load_current_rules(spark, sf_dir), *columns)
    return complaints.summarize_features(add_product_history(labeled, sized_like=store))
