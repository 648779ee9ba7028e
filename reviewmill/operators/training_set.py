"""Exclude evaluation reviews from the training set and summarize its class distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.measures import window_sum
from reviewmill.functions.outcomes import has_status
from reviewmill.labels import LABELED
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA


def flag_evaluation_rows(labeled: DataFrame, evaluation_ids: DataFrame) -> DataFrame:
    """Add an ``_evaluated`` flag for reviews in ``evaluation_ids``, the sheets' distinct review ids."""
    flagged = labeled.join(
        evaluation_ids.withColumn("_evaluated", F.lit(True)), "review_id", "left"
    )
    return flagged.withColumn("_evaluated", F.isnotnull("_evaluated"))


def is_training_row() -> Column:
    """Return a predicate for LABELED reviews that are not on any evaluation sheet. Requires ``_evaluated``."""
    return has_status(LABELED) & ~F.col("_evaluated")


def select_training_rows(labeled: DataFrame, evaluation_ids: DataFrame) -> DataFrame:
    """Return the LABELED reviews whose id is not in ``evaluation_ids``."""
    return (
        flag_evaluation_rows(labeled, evaluation_ids)
        .filter(is_training_row())
        .select(*labeled.columns)
    )


def mask_non_candidates(labeled: DataFrame) -> DataFrame:
    """Null out all columns except id, label and status for reviews that are counted but can't be used for training."""
    columns_to_mask = labeled.drop(
        "review_id", "weak_label", "weak_label_status"
    ).columns
    return labeled.withColumns(
        {name: F.when(has_status(LABELED), F.col(name)) for name in columns_to_mask}
    )


def count_candidates(
    labeled: DataFrame, evaluation_ids: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count reviews, training candidates and candidates held out for evaluation per weak label, including null.

    ``extra_aggs`` are computed over the flagged reviews in the same pass.
    """
    is_candidate = has_status(LABELED)
    return (
        flag_evaluation_rows(labeled, evaluation_ids)
        .groupBy("weak_label")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_candidate).alias("candidates"),
            F.count_if(is_candidate & F.col("_evaluated")).alias("removed"),
            *extra_aggs,
        )
        .withColumn("training_rows", F.col("candidates") - F.col("removed"))
    )


def summarize_classes(labeled: DataFrame, evaluation_ids: DataFrame) -> DataFrame:
    """Return the class distribution that the training set would have, with overall totals."""
    return (
        count_candidates(labeled, evaluation_ids)
        .withColumn(
            "training_share", F.try_divide("training_rows", window_sum("training_rows"))
        )
        .withColumn("total_reviews", window_sum("reviews"))
        .withColumn("evaluation_ids", evaluation_ids.agg(F.count("*")).scalar())
        .filter(F.col("candidates") > 0)
        .drop("reviews")
    )


def find_leaks(training: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the training reviews found on any evaluation sheet, with occurrence counts and the first sheet id."""
    evaluation_stats = annotations.groupBy("review_id").agg(
        F.count("*").alias("evaluation_rows"),
        F.count_distinct("sheet_id").alias("sheets"),
        F.min("sheet_id").alias("first_sheet_id"),
    )
    return training.select("review_id", "weak_label").join(
        evaluation_stats, "review_id"
    )


def select_training_ids(training: DataFrame) -> DataFrame:
    """Return the training set's review ids with a sort-merge join hint.

    Spark underestimates their size and would otherwise collect and broadcast them for every job that joins them.
    """
    return training.select("review_id").hint("merge")


def compute_class_weights(training: DataFrame) -> DataFrame:
    """Compute each class's row count, share and balanced loss weight."""
    total_rows = window_sum("class_rows")
    num_classes = window_sum(F.lit(1))
    return (
        training.groupBy("weak_label")
        .agg(F.count("*").alias("class_rows"))
        .withColumns(
            {
                "share": F.col("class_rows") / total_rows,
                "weight": total_rows / (num_classes * F.col("class_rows")),
            }
        )
    )


def fingerprint_training_rows(training: DataFrame) -> DataFrame:
    """Select the columns that ``compare_versions`` needs, replacing the canonical columns with a content hash."""
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*CANONICAL_REVIEW_SCHEMA.names)), 256)
    ).alias("content")
    return training.select(
        "review_id", "weak_label", "product_prior_review_count", content_hash
    )


def compare_versions(
    old: DataFrame, new: DataFrame, evaluation_ids: DataFrame
) -> DataFrame:
    """Diff two fingerprinted training sets, classifying each review as added, held_out, dropped, revised or kept."""
    old, new = (
        fingerprints.toDF(
            "review_id", f"{prefix}_label", f"{prefix}_prior_count", f"{prefix}_content"
        )
        for prefix, fingerprints in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.isnull("old_content"), "added")
        .when(F.col("evaluated"), "held_out")
        .when(F.isnull("new_content"), "dropped")
        .when(F.col("old_content") != F.col("new_content"), "revised")
        .otherwise("kept")
    )
    # The full outer join sorts the old version by id anyway, so broadcasting the ids would save nothing.
    return (
        old.join(
            evaluation_ids.withColumn("evaluated", F.lit(True)).hint("merge"),
            "review_id",
            "left",
        )
        .join(new, "review_id", "full")
        .withColumn("change_type", change_type)
        .select(
            "review_id",
            "change_type",
            "old_label",
            "new_label",
            "old_prior_count",
            "new_prior_count",
        )
    )
