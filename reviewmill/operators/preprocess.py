"""Preprocessing of canonical reviews: deduplication, text cleaning, and date, length and product history features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.text import clean_text, has_text, word_count
from reviewmill.functions.times import utc_date, utc_timestamp
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.history import HISTORY_COLUMNS, add_product_history
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA, conform_to_schema

ROW_FEATURES = (
    "cleaned_review_text",
    "review_datetime",
    "review_date",
    "review_length_chars",
    "review_word_count",
)
PROCESSED_COLUMNS = (*CANONICAL_REVIEW_SCHEMA.names, *ROW_FEATURES, *HISTORY_COLUMNS)


def drop_empty_text(reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Drop rows whose text is null or empty after cleaning."""
    return reviews.filter(has_text(F.col(text_col)))


def add_row_features(reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add row-level features: cleaned text, UTC timestamp and date, and character and word counts."""
    cleaned_text = F.col("cleaned_review_text")
    return reviews.withColumn(
        "cleaned_review_text", clean_text(F.col(text_col))
    ).withColumns(
        {
            "review_datetime": utc_timestamp(F.col("timestamp")),
            "review_date": utc_date(F.col("timestamp")),
            "review_length_chars": F.length(cleaned_text),
            "review_word_count": word_count(cleaned_text),
        }
    )


def clean_reviews(reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Drop rows with empty text and add row-level features. Supports streaming DataFrames."""
    return add_row_features(drop_empty_text(reviews, text_col), text_col)


def preprocess(reviews: DataFrame) -> DataFrame:
    """Return one processed row per non-empty review. Duplicates and empty reviews are excluded from product history.

    Text is cleaned last to avoid shuffling both the raw and the cleaned text.
    """
    canonical = conform_to_schema(
        reviews, CANONICAL_REVIEW_SCHEMA, "the canonical reviews"
    )
    valid_reviews = drop_empty_text(deduplicate(canonical))
    return add_row_features(
        add_product_history(valid_reviews, sized_like=canonical)
    ).select(*PROCESSED_COLUMNS)
