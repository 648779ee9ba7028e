"""Queries that build, audit, split and featurize training sets."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.model.drift import measure_drift
from reviewmill.model.tfidf import fit_vocabulary, compute_tfidf
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.joins import distinct_join_keys
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews, preprocess
from reviewmill.operators.training_set import (
    mask_non_candidates,
    summarize_classes,
    compute_class_weights,
)
from reviewmill.plans.end_to_end import build_training_set, refresh_training
from reviewmill.plans.training_set import (
    audit_leakage,
    publish_training_set,
    split_training_set,
)
from reviewmill.queries.tables import (
    load_current_rules,
    load_labeled_store,
    table,
    table_path,
)
from reviewmill.sources.publishing import publish
from reviewmill.sources.workspace import materialize, new_scratch_path, temporary_table


def create_training_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and verify a training set of the store's LABELED reviews, excluding the evaluation set."""
    labeled = add_weak_labels(
        preprocess(table(spark, sf_dir, "ingested_reviews")),
        load_current_rules(spark, sf_dir),
    )
    evaluation_path = table_path(sf_dir, "human_labels")
    output_path = new_scratch_path(spark, "training")
    with temporary_table(mask_non_candidates(labeled)) as materialized:
        return publish_training_set(
            spark, materialized, evaluation_path, output_path
        ).reviews


def raw_to_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ingestion, preprocessing, labeling and selection as one resumable job."""
    input_paths = [
        table_path(sf_dir, name)
        for name in ("product_meta", "raw_reviews", "human_labels")
    ]
    return build_training_set(
        spark,
        *input_paths,
        new_scratch_path(spark, "stages"),
        load_current_rules(spark, sf_dir)
    ).select(
        "review_id",
        "product_id",
        "cleaned_review_text",
        "rating",
        "review_date",
        "review_word_count",
        "product_prior_review_count",
        "product_prior_average_rating",
        "weak_label",
    )


def refresh_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training set, refresh it with review updates and human labels, and return the changes."""
    store_path, *update_paths = (
        table_path(sf_dir, name)
        for name in ("ingested_reviews", "review_updates", "human_labels")
    )
    output_dir = new_scratch_path(spark, "refreshed")
    rules = load_current_rules(spark, sf_dir)
    refresh_training(spark, store_path, None, None, output_dir, rules)
    return refresh_training(spark, store_path, *update_paths, output_dir, rules)


def training_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count training candidates per class and how many are held out for evaluation."""
    return summarize_classes(
        load_labeled_store(spark, sf_dir),
        distinct_join_keys(table(spark, sf_dir, "human_labels"), "review_id"),
    )


def training_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reviews that appear in both the frozen training set and the evaluation set."""
    return audit_leakage(
        spark,
        table_path(sf_dir, "training_reviews"),
        table_path(sf_dir, "human_labels"),
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign training reviews to an 80/20 train/validation split, stratified by class."""
    return split_training_set(
        spark,
        table(spark, sf_dir, "training_reviews").select("review_id", "weak_label"),
    )


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute class weights so that every class contributes equally to the loss."""
    return compute_class_weights(table(spark, sf_dir, "training_reviews"))


def tfidf_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the training vocabulary and return each term with its frequencies and IDF."""
    return fit_vocabulary(table(spark, sf_dir, "training_reviews"))


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF vector for each training review."""
    return _featurize(spark, sf_dir, table(spark, sf_dir, "training_reviews"))


def tfidf_transform_new_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectorize ingested reviews using a vocabulary fitted only on the training set."""
    return _featurize(
        spark,
        sf_dir,
        clean_reviews(deduplicate(table(spark, sf_dir, "ingested_reviews"))),
    )


def model_input_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each load's term distribution drift from the training set to indicate when to retrain."""
    return measure_drift(
        table(spark, sf_dir, "review_updates"),
        materialize(tfidf_vocabulary(spark, sf_dir)),
    )


def _featurize(spark: SparkSession, sf_dir: str, documents: DataFrame) -> DataFrame:
    vocabulary = publish(
        tfidf_vocabulary(spark, sf_dir), new_scratch_path(spark, "vocabulary")
    )
    return compute_tfidf(documents, vocabulary)
