"""Build a training set that is disjoint from the human evaluation set."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.bounded import count_largest_groups
from reviewmill.errors import DataError, LeakageError
from reviewmill.labels import LABELED
from reviewmill.operators.joins import prepare_lookup, row_weight
from reviewmill.operators.splits import split_stratified
from reviewmill.operators.training_set import (
    count_candidates,
    find_leaks,
    flag_evaluation_rows,
    is_training_row,
    select_training_rows,
)
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, select_fields
from reviewmill.sources.parquet import Source, read_dataset, write_table
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.sheets import read_sheets
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import materialize

log = logging.getLogger(__name__)

_EVALUATION_ID_SCHEMA = select_fields(ANNOTATION_SHEET_SCHEMA, "review_id")


@dataclass(frozen=True)
class TrainingSet:
    """The published training rows, with row counts for each filtering step."""

    reviews: DataFrame
    total_reviews: int
    candidates: int
    removed: int
    class_rows: dict[str, int]
    repeated_evaluation_ids: DataFrame

    @property
    def rows(self) -> int:
        return self.candidates - self.removed


def publish_training_set(
    spark: SparkSession, labeled: Source, evaluation: Source, output: str
) -> TrainingSet:
    """Publish the LABELED reviews that do not appear on any evaluation sheet.

    Rows are validated before the write, and the staged files are validated again before replacing the existing output.
    """
    reviews = read_dataset(spark, labeled)
    id_counts = materialize(
        read_sheets(spark, evaluation, _EVALUATION_ID_SCHEMA)
        .dropna()
        .groupBy("review_id")
        .count()
    )
    agg_exprs = (
        F.count("*"),
        F.count_if(F.col("count") > 1),
        F.sum(row_weight("review_id")),
    )
    distinct_count, duplicate_count, lookup_size = id_counts.agg(*agg_exprs).first()
    evaluation_ids = id_counts.select("review_id")
    duplicates = id_counts.filter(F.col("count") > 1)
    log.info("Evaluation ids to exclude: %d", distinct_count)
    if duplicate_count:
        log.warning(
            "Evaluation ids that occur more than once: %d, such as %s",
            duplicate_count,
            dict(duplicates.take(3)),
        )

    # Each job rebuilds the broadcast. That is worthwhile for full review rows, but not for checks that mostly read ids.
    training = select_training_rows(
        reviews, prepare_lookup(evaluation_ids, at_most=lookup_size)
    )
    class_stats = count_candidates(
        reviews, evaluation_ids, *_violation_counts(is_training_row())
    ).collect()
    expected_count, leaked_count, invalid_count = (
        sum(row[name] for row in class_stats)
        for name in ("training_rows", "leaked", "faulty")
    )
    _raise_on_violations(leaked_count, invalid_count)
    with PublishedOutput(Storage(spark), output).replacing() as staging_path:
        written_count = verify_training_rows(
            write_table(training, staging_path), evaluation_ids
        )
        if written_count != expected_count:
            raise DataError(
                f"{written_count} training rows were written instead of {expected_count}"
            )

    result = TrainingSet(
        reviews=spark.read.schema(training.schema).parquet(output),
        total_reviews=sum(row.reviews for row in class_stats),
        candidates=sum(row.candidates for row in class_stats),
        removed=sum(row.removed for row in class_stats),
        class_rows={
            row.weak_label: row.training_rows
            for row in class_stats
            if row.training_rows
        },
        repeated_evaluation_ids=duplicates,
    )
    log.info(
        "Reviews: %d; candidates: %d; removed: %d",
        result.total_reviews,
        result.candidates,
        result.removed,
    )
    log.info("Training rows: %d; by class: %s", result.rows, result.class_rows)
    return result


def verify_training_rows(training: DataFrame, evaluation_ids: DataFrame) -> int:
    """Return the row count, raising if any row is in the evaluation set, lacks a weak label or isn't LABELED."""
    flagged = flag_evaluation_rows(training, evaluation_ids)
    row_count, leaked_count, invalid_count = flagged.agg(
        F.count("*"), *_violation_counts(F.lit(True))
    ).first()
    _raise_on_violations(leaked_count, invalid_count)
    return row_count


def _violation_counts(row_filter: Column) -> list[Column]:
    is_unlabeled = F.isnull("weak_label") | ~F.col("weak_label_status").eqNullSafe(
        LABELED
    )
    violations = {"leaked": F.col("_evaluated"), "faulty": is_unlabeled}
    return [
        F.count_if(row_filter & condition).alias(name)
        for name, condition in violations.items()
    ]


def _raise_on_violations(leaked_count: int, invalid_count: int) -> None:
    if leaked_count:
        raise LeakageError(f"Evaluation reviews in the training set: {leaked_count}")
    if invalid_count:
        raise DataError(
            f"Training rows without an accepted weak label: {invalid_count}"
        )


def audit_leakage(
    spark: SparkSession, training: Source, evaluation: Source
) -> DataFrame:
    """Return stored training reviews that have since entered the evaluation set. Leakage is logged, not raised."""
    leaks = materialize(
        find_leaks(
            read_dataset(spark, training),
            read_sheets(spark, evaluation, _EVALUATION_ID_SCHEMA),
        )
    )
    if leaked_count := leaks.count():
        log.warning(
            "Leakage audit failed: %d training reviews are in the evaluation set",
            leaked_count,
        )
    else:
        log.info("Leakage audit passed: 0 training reviews are in the evaluation set")
    return leaks


def split_training_set(spark: SparkSession, training: Source) -> DataFrame:
    """Assign each row to the training or validation split, and log row counts by split and class."""
    split_df = split_stratified(read_dataset(spark, training))
    log.info(
        "Most rows by side and class: %s",
        count_largest_groups(split_df, "split", "weak_label"),
    )
    return split_df
