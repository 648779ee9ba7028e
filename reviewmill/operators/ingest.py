"""Product filtering and conversion of raw reviews to the canonical schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.identity import review_id
from reviewmill.functions.products import HEADPHONES, ProductFamily
from reviewmill.operators.joins import prepare_lookup
from reviewmill.schemas import (
    PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    conform_to_schema,
    require_columns,
)

PRODUCT_FILTER_COLUMNS = ("in_category", "title_matches", "standard_id")


def evaluate_product_filters(
    catalogue: DataFrame, family: ProductFamily = HEADPHONES
) -> DataFrame:
    """Return each catalogue row's product_id, a flag per filter, and ``qualifies``, which is true if all pass."""
    flags = conform_to_schema(
        catalogue, PRODUCT_SCHEMA, "the product catalogue"
    ).select(
        F.col("parent_asin").alias("product_id"),
        family.in_category(F.col("categories")).alias("in_category"),
        family.title_matches(F.col("title")).alias("title_matches"),
        family.standard_id(F.col("parent_asin")).alias("standard_id"),
    )
    return flags.withColumn(
        "qualifies",
        F.col("in_category") & F.col("title_matches") & F.col("standard_id"),
    )


def select_products(
    catalogue: DataFrame, family: ProductFamily = HEADPHONES
) -> DataFrame:
    """Return the distinct ids of products with at least one catalogue row that passes all filters."""
    return (
        evaluate_product_filters(catalogue, family)
        .filter("qualifies")
        .select("product_id")
        .distinct()
    )


def filter_reviews_by_family(
    raw: DataFrame, catalogue: DataFrame, family: ProductFamily = HEADPHONES
) -> DataFrame:
    """Filter batch or streaming raw reviews to the family's products, without deduplicating."""
    products = select_products(catalogue, family).withColumnRenamed(
        "product_id", "parent_asin"
    )
    return raw.join(
        prepare_lookup(products, at_most=catalogue.count()), "parent_asin", "left_semi"
    )


def raw_review_id() -> Column:
    """Compute a raw review's id. Duplicates that differ only in votes, rating, title or verified flag share an id."""
    return review_id(
        F.col("parent_asin"), F.col("user_id"), F.col("timestamp"), F.col("text")
    )


def canonicalize(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Project raw reviews to the eight canonical columns, followed by ``extra_cols``."""
    require_columns(raw.columns, RAW_REVIEW_SCHEMA.names, "the raw reviews")
    return raw.select(
        raw_review_id().alias("review_id"),
        F.col("parent_asin").alias("product_id"),
        F.col("title").alias("review_title"),
        F.col("text").alias("review_text"),
        F.col("rating").cast("double"),
        F.col("timestamp").cast("long"),
        F.col("helpful_vote").cast("long").alias("helpful_votes"),
        "verified_purchase",
        *extra_cols,
    )
