"""Stateless streaming jobs that emit at most one row per incoming review. Late data is never dropped."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewmill.functions.products import HEADPHONES, ProductFamily
from reviewmill.model.classifier import Classifier
from reviewmill.operators.ingest import canonicalize, filter_reviews_by_family
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.schemas import (
    PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REVIEW_UPDATE_SCHEMA,
    struct,
    select_fields,
)
from reviewmill.sources.parquet import Source, read_external_dataset
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.storage import Storage
from reviewmill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batches,
    append_rows,
    read_parquet_stream,
)

LABELED_UPDATE_SCHEMA = struct(
    select_fields(
        REVIEW_UPDATE_SCHEMA, "review_id", "product_id", "rating", "loaded_at"
    ),
    cleaned_review_text="string",
    review_date="date",
    review_word_count="integer",
    weak_label="string",
    weak_label_status="string",
)

SCORED_UPDATE_SCHEMA = struct(
    select_fields(
        LABELED_UPDATE_SCHEMA, "review_id", "loaded_at", "cleaned_review_text"
    ),
    predicted_label="string",
    probability="double",
)


def start_ingest_stream(
    spark: SparkSession,
    catalogue: Source,
    reviews_path: str,
    output_path: str,
    family: ProductFamily = HEADPHONES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the product family's incoming raw reviews to ``output_path`` in the canonical schema."""
    products_df = read_external_dataset(
        spark, catalogue, PRODUCT_SCHEMA, "the product catalogue"
    )
    raw_df = read_parquet_stream(spark, reviews_path, RAW_REVIEW_SCHEMA, pace)
    return append_rows(
        canonicalize(filter_reviews_by_family(raw_df, products_df, family)),
        output_path,
        pace,
    )


def start_labeling_stream(
    spark: SparkSession,
    updates_path: str,
    output_path: str,
    rules: RuleSet = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean and weakly label incoming updates that have usable text, and append them to ``output_path``."""
    labeled_df = add_weak_labels(
        clean_reviews(
            read_parquet_stream(spark, updates_path, REVIEW_UPDATE_SCHEMA, pace)
        ),
        rules,
    )
    return append_rows(
        labeled_df.select(*LABELED_UPDATE_SCHEMA.names), output_path, pace
    )


def start_scoring_stream(
    spark: SparkSession,
    updates_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Use a saved model to score incoming updates that have usable text, and append them to ``output_path``.

    The model is copied to ``<output_path>.model`` on the first run, so a restarted stream uses the same weights
    even if a newer model has since been published.
    """
    pinned_model_path = f"{output_path.rstrip('/')}.model"
    if not PublishedOutput(Storage(spark), pinned_model_path).is_published():
        Classifier.load(spark, model_path).save(pinned_model_path)
    classifier = Classifier.load(spark, pinned_model_path)
    cleaned_df = clean_reviews(
        read_parquet_stream(spark, updates_path, REVIEW_UPDATE_SCHEMA, pace)
    )
    texts_df = cleaned_df.select("review_id", "loaded_at", "cleaned_review_text")
    return append_batches(
        texts_df,
        lambda batch_df: classifier.predict(batch_df).select(
            *SCORED_UPDATE_SCHEMA.names
        ),
        output_path,
        pace,
    )
