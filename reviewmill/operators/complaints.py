"""Complaint metrics from labeled reviews, by product, seller, category and month.

Reviews are aggregated before joins and windows to avoid data skew from best-selling products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmill.functions.literals import string_array
from reviewmill.functions.measures import window_sum, total
from reviewmill.functions.outcomes import has_status, is_complaint, outcome
from reviewmill.labels import ABSTAIN, CONFLICT, NO_COMPLAINT
from reviewmill.operators.ranking import top_n_per_group


def count_labels(labeled: DataFrame) -> DataFrame:
    """Count reviews by status and weak label, with each group's share of its status and of all reviews."""
    return (
        labeled.groupBy("weak_label_status", "weak_label")
        .agg(F.count("*").alias("reviews"))
        .withColumn("total_reviews", window_sum("reviews"))
        .withColumn("status_reviews", window_sum("reviews", "weak_label_status"))
        .select(
            "weak_label_status",
            "weak_label",
            "reviews",
            "status_reviews",
            "total_reviews",
        )
        .withColumn("share", F.col("reviews") / F.col("total_reviews"))
        .withColumn("share_of_status", F.col("reviews") / F.col("status_reviews"))
    )


def profile_products(labeled: DataFrame) -> DataFrame:
    """Compute each product's labeling outcome counts, complaint rate, mean rating and most frequent complaint."""
    return (
        _label_counts(labeled, "product_id")
        .groupBy("product_id")
        .agg(
            _review_count(),
            _complaint_count(),
            total("count", F.col("weak_label") == NO_COMPLAINT).alias("no_complaint"),
            total("count", has_status(ABSTAIN)).alias("abstained"),
            total("count", has_status(CONFLICT)).alias("conflicting"),
            (_complaint_count() / _review_count()).alias("complaint_rate"),
            _average_rating(),
            _most_frequent_complaint(),
        )
    )


def top_products_by_complaint_rate(
    labeled: DataFrame, top_n: int = 10, min_reviews: int = 20
) -> DataFrame:
    """Return the products with the highest rate of each complaint type, among those with at least ``min_reviews``."""
    rates = (
        _label_counts(labeled, "product_id")
        .withColumn("reviews", window_sum("count", "product_id"))
        .filter(is_complaint() & (F.col("reviews") >= min_reviews))
        .withColumns(
            {
                "complaints": F.col("count"),
                "complaint_rate": F.col("count") / F.col("reviews"),
            }
        )
    )
    order = [F.desc("complaint_rate"), F.desc("complaints")]
    top_products = top_n_per_group(
        rates, ["weak_label"], order, "product_id", top_n, "position"
    )
    return top_products.select(
        "weak_label",
        "position",
        "product_id",
        "reviews",
        "complaints",
        "complaint_rate",
    )


def most_helpful_reviews(labeled: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the reviews with the most helpful votes for each product and complaint type."""
    keys = ["product_id", "weak_label"]
    complaints = labeled.filter(is_complaint())
    totals = complaints.groupBy(*keys).agg(F.count("*").alias("group_complaints"))
    return (
        top_n_per_group(
            complaints,
            keys,
            [F.desc_nulls_last("helpful_votes")],
            "review_id",
            top_n,
            "position",
        )
        .select(
            *keys,
            "position",
            "review_id",
            "helpful_votes",
            "rating",
            "review_date",
            "cleaned_review_text",
        )
        .join(totals, keys)
    )


def label_trend(labeled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute each label's monthly share of reviews, with its previous-month and rolling three-month shares."""
    counts = (
        _label_counts(_with_review_month(labeled), "review_month")
        .withColumn("label", F.explode(string_array(labels)))
        .groupBy("review_month", "label")
        .agg(
            total("count").alias("month_reviews"),
            total("count", F.col("weak_label") == F.col("label")).alias("labeled"),
        )
    )
    month_window = Window.partitionBy("label").orderBy(
        F.year("review_month") * 12 + F.month("review_month")
    )

    def rolling_share(start: int, end: int) -> Column:
        window = month_window.rangeBetween(start, end)
        return F.sum("labeled").over(window) / F.sum("month_reviews").over(window)

    return counts.withColumns(
        {
            "share": rolling_share(0, 0),
            "previous_share": rolling_share(-1, -1),
            "three_month_share": rolling_share(-2, 0),
        }
    )


def detect_complaint_spikes(
    labeled: DataFrame,
    factor: int = 2,
    min_complaints: int = 3,
    min_prior_reviews: int = 10,
) -> DataFrame:
    """Find months in which a product's complaint rate is at least ``factor`` times its rate over all prior months."""
    prior_months = (
        Window.partitionBy("product_id")
        .orderBy("review_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Compare the rates by cross-multiplying. Use decimals because the results can overflow 64 bits.
    scaled_current = F.col("complaints").cast("decimal(16,0)") * F.col("prior_reviews")
    scaled_threshold = F.col("prior_complaints").cast("decimal(16,0)") * (
        F.col("reviews") * factor
    )
    return (
        _label_counts(_with_review_month(labeled), "product_id", "review_month")
        .groupBy("product_id", "review_month")
        .agg(_review_count(), _complaint_count(), _most_frequent_complaint())
        .select(
            "product_id",
            "review_month",
            "reviews",
            "complaints",
            F.sum("reviews").over(prior_months).alias("prior_reviews"),
            F.sum("complaints").over(prior_months).alias("prior_complaints"),
            "top_complaint",
        )
        .filter(
            (F.col("complaints") >= min_complaints)
            & (F.col("prior_reviews") >= min_prior_reviews)
            & (scaled_current >= scaled_threshold)
        )
    )


def score_stores(labeled: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute complaint rate and mean rating per seller, assigning multi-seller products to the first by name."""
    stores = catalogue.groupBy(F.col("parent_asin").alias("product_id")).agg(
        F.min("store").alias("store")
    )
    return _aggregate_product_totals(
        _product_totals(labeled).join(stores, "product_id", "left"), "store"
    ).drop("abstained")


def score_categories(labeled: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute complaint rate per category. A review counts once per distinct category in its product's listings."""
    categories = catalogue.select(
        F.col("parent_asin").alias("product_id"),
        F.explode("categories").alias("category"),
    )
    products = _product_totals(labeled).join(
        categories.dropna().distinct(), "product_id"
    )
    return _aggregate_product_totals(products, "category").drop("average_rating")


def summarize_features(labeled: DataFrame) -> DataFrame:
    """Summarize ratings, review lengths and product history by labeling outcome and verified purchase.

    The median is exact and is computed from a histogram of word counts rather than from individual reviews.
    """
    return (
        labeled.groupBy(
            outcome().alias("outcome"), "verified_purchase", "review_word_count"
        )
        .agg(
            F.count("*").alias("count"),
            *_rating_totals(),
            F.sum("product_prior_average_rating").alias("prior_stars"),
            F.count("product_prior_average_rating").alias("prior_rated"),
            F.count_if(F.col("product_prior_review_count") == 0).alias("first_reviews"),
            F.sum("review_length_chars").alias("chars"),
        )
        .groupBy("outcome", "verified_purchase")
        .agg(
            _review_count(),
            _average_rating(),
            F.try_divide(F.sum("prior_stars"), F.sum("prior_rated")).alias(
                "average_prior_rating"
            ),
            F.sum("first_reviews").alias("first_reviews"),
            (F.sum("chars") / _review_count()).alias("average_chars"),
            F.percentile("review_word_count", 0.5, F.col("count")).alias(
                "median_words"
            ),
        )
    )


def _with_review_month(labeled: DataFrame) -> DataFrame:
    return labeled.filter(F.isnotnull("review_date")).withColumn(
        "review_month", F.trunc("review_date", "month")
    )


def _label_counts(labeled: DataFrame, *keys: str) -> DataFrame:
    return labeled.groupBy(*keys, "weak_label_status", "weak_label").agg(
        F.count("*").alias("count"), *_rating_totals()
    )


def _product_totals(labeled: DataFrame) -> DataFrame:
    return labeled.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(is_complaint()).alias("complaints"),
        F.count_if(has_status(ABSTAIN)).alias("abstained"),
        *_rating_totals(),
    )


def _aggregate_product_totals(products: DataFrame, key: str) -> DataFrame:
    return products.groupBy(key).agg(
        F.count("*").alias("products"),
        *[F.sum(name).alias(name) for name in ("reviews", "complaints", "abstained")],
        (F.sum("complaints") / F.sum("reviews")).alias("complaint_rate"),
        _average_rating(),
    )


def _rating_totals() -> list[Column]:
    return [F.sum("rating").alias("stars"), F.count("rating").alias("rated")]


def _average_rating() -> Column:
    return F.try_divide(F.sum("stars"), F.sum("rated")).alias("average_rating")


def _review_count() -> Column:
    return total("count").alias("reviews")


def _complaint_count() -> Column:
    return total("count", is_complaint()).alias("complaints")


def _most_frequent_complaint() -> Column:
    most_frequent_first = F.when(
        is_complaint(), F.struct(-F.col("count"), "weak_label")
    )
    return F.min_by("weak_label", most_frequent_first).alias("top_complaint")
