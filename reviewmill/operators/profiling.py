"""Exact profiling reports on raw data and on how ingest and preprocessing will affect it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from reviewmill.functions.measures import total
from reviewmill.functions.products import HEADPHONES, ProductFamily
from reviewmill.functions.text import has_text
from reviewmill.operators.ingest import (
    PRODUCT_FILTER_COLUMNS,
    canonicalize,
    evaluate_product_filters,
    raw_review_id,
)
from reviewmill.operators.joins import estimate_broadcast_size, prepare_lookup
from reviewmill.schemas import RAW_REVIEW_SCHEMA, conform_to_schema

# These fields are hashed for distinct counts to avoid shuffling the full text.
_LONG_FIELDS = ("title", "text")


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the numeric range of each required field in a single scan."""

    def profile_field(field: StructField) -> Column:
        value = F.col(field.name)
        is_blank = (
            ~value.rlike(r"\S")
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        ).cast("double")
        distinct_key = (
            F.unhex(F.sha2(value, 256)) if field.name in _LONG_FIELDS else value
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count_if(value.isNotNull())).alias("null_rows"),
            F.count_if(is_blank).alias("blank_rows"),
            F.count_distinct(distinct_key).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    profiles = conform_to_schema(raw, RAW_REVIEW_SCHEMA, "the raw reviews").agg(
        F.array(*map(profile_field, RAW_REVIEW_SCHEMA)).alias("fields")
    )
    return profiles.select(F.inline("fields"))


def compute_filter_funnel(
    raw: DataFrame, catalogue: DataFrame, family: ProductFamily = HEADPHONES
) -> DataFrame:
    """Count catalogue rows, products and reviews for each combination of product filter results."""
    listing_counts = (
        evaluate_product_filters(catalogue, family)
        .groupBy(*PRODUCT_FILTER_COLUMNS, "product_id")
        .count()
    )
    review_counts = raw.groupBy(F.col("parent_asin").alias("product_id")).agg(
        F.count("*").alias("reviews")
    )
    return (
        listing_counts.join(review_counts, "product_id", "left")
        .groupBy(*PRODUCT_FILTER_COLUMNS)
        .agg(
            total("count").alias("metadata_rows"),
            F.count("product_id").alias("products"),
            total("reviews").alias("reviews"),
        )
    )


def compute_attrition(
    raw: DataFrame, catalogue: DataFrame, family: ProductFamily = HEADPHONES
) -> DataFrame:
    """Count the raw reviews dropped at each ingest and preprocessing step, and those that remain."""
    products = (
        evaluate_product_filters(catalogue, family)
        .groupBy(F.col("product_id").alias("parent_asin"))
        .agg(F.bool_or("qualifies").alias("qualifies"))
    )
    has_product_id = F.col("identified")
    qualifies = F.col("qualifies")
    has_usable_text = F.col("usable")
    # Group ingested rows by review id, and rows dropped at ingest by drop reason.
    group_counts = (
        conform_to_schema(raw, RAW_REVIEW_SCHEMA, "the raw reviews")
        .join(
            prepare_lookup(
                products,
                at_most=estimate_broadcast_size(catalogue.select("parent_asin")),
            ),
            "parent_asin",
            "left",
        )
        .groupBy(
            (F.coalesce("parent_asin", F.lit("")) != "").alias("identified"),
            qualifies,
            F.when(qualifies, F.unhex(raw_review_id())).alias("review"),
            has_text(F.col("text")).alias("usable"),
        )
        .count()
    )
    outcome_counts = {
        "no_product_id": total("count", ~has_product_id),
        "unlisted_product": total("count", has_product_id & qualifies.isNull()),
        "other_product": total("count", has_product_id & ~qualifies),
        "duplicate": total("count", qualifies) - F.count_if(qualifies),
        "no_text": F.count_if(qualifies & ~has_usable_text),
        "kept": F.count_if(qualifies & has_usable_text),
    }
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(outcome).alias("outcome"),
            review_count.alias("reviews"),
            F.try_divide(review_count, total("count")).alias("share"),
        )
        for step, (outcome, review_count) in enumerate(outcome_counts.items(), 1)
    ]
    return group_counts.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def find_duplicate_reviews(raw: DataFrame) -> DataFrame:
    """Return each duplicated review with its row count, distinct version count and range of helpful votes."""
    versions = (
        canonicalize(raw)
        .groupBy(
            "review_id",
            "product_id",
            "review_title",
            "rating",
            "helpful_votes",
            "verified_purchase",
        )
        .count()
    )
    return (
        versions.groupBy("review_id", "product_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("helpful_votes").alias("min_votes"),
            F.max("helpful_votes").alias("max_votes"),
        )
        .filter(F.col("copies") > 1)
    )
