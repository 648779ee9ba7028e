"""Queries that issue annotation sheets, validate the returned sheets and evaluate the weak labels against them."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import agreement, sheet_checks
from reviewmill.operators.metrics import Evaluation, filter_supported_annotations
from reviewmill.operators.sampling import SamplingDesign
from reviewmill.plans.annotation import issue_sheet
from reviewmill.plans.evaluation import freeze_evaluation
from reviewmill.plans.validation import publish_merged, validate_sheets
from reviewmill.queries.tables import (
    load_current_rules,
    load_labeled_store,
    load_returned_and_issued_sheets,
    table,
)
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA
from reviewmill.sources.sheets import read_sheets, write_sheets
from reviewmill.sources.workspace import new_scratch_path


def create_annotation_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Issue a stratified sample as a blind annotation CSV and a metadata CSV, and return the metadata."""
    sheet = issue_sheet(
        spark,
        load_labeled_store(spark, sf_dir, "cleaned_review_text"),
        new_scratch_path(spark, "sheet"),
    )
    return sheet.rows.select(*METADATA_SHEET_SCHEMA.names)


def next_annotation_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Issue a full sheet of reviews that do not appear on any earlier sheet."""
    sheet = issue_sheet(
        spark,
        load_labeled_store(spark, sf_dir, "cleaned_review_text"),
        new_scratch_path(spark, "sheet"),
        SamplingDesign(independent_global_draw=False),
        earlier_sheets=load_returned_and_issued_sheets(spark, sf_dir),
    )
    return sheet.rows.drop("weak_label", "weak_label_status")


def validate_human_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each returned sheet, and publish those that pass with their weak labels."""
    return validate_sheets(
        spark,
        *load_returned_and_issued_sheets(spark, sf_dir),
        new_scratch_path(spark, "validation")
    ).verdicts


def merge_annotation_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every unambiguous annotation with its recorded weak label."""
    return publish_merged(
        spark,
        *load_returned_and_issued_sheets(spark, sf_dir),
        new_scratch_path(spark, "annotations")
    )


def freeze_evaluation_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one human label per review by majority vote across sheets, marking those with no majority as disputed."""
    evaluation_set = freeze_evaluation(
        spark,
        *load_returned_and_issued_sheets(spark, sf_dir),
        new_scratch_path(spark, "evaluation")
    )
    return evaluation_set.reviews.drop("votes_by_label")


def sheet_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each returned sheet to its own CSV file and read the files back."""
    sheets_dir = new_scratch_path(spark, "sheets")
    write_sheets(table(spark, sf_dir, "human_labels"), sheets_dir)
    return read_sheets(spark, sheets_dir, ANNOTATION_SHEET_SCHEMA)


def sheet_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids that are duplicated within a sheet."""
    return sheet_checks.find_duplicate_ids(
        *load_returned_and_issued_sheets(spark, sf_dir)
    )


def sheet_id_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the reviews that were issued but not returned, or returned but never issued."""
    return sheet_checks.find_unmatched_reviews(
        *load_returned_and_issued_sheets(spark, sf_dir)
    )


def sheet_label_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the annotations that need relabeling because their label is missing or invalid."""
    return sheet_checks.find_invalid_labels(table(spark, sf_dir, "human_labels"))


def sheet_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single list of every id and label that makes a sheet fail validation."""
    returned, issued = load_returned_and_issued_sheets(spark, sf_dir)
    return sheet_checks.list_findings(
        returned, sheet_checks.compute_id_stats(returned, issued)
    )


def human_labels_by_weak_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of human labels for each weak-label status (labeled, abstain or conflict)."""
    return agreement.human_labels_by_status(_load_merged_sheets(spark, sf_dir))


def weak_label_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision of each recorded weak label against the human labels."""
    return agreement.precision_by_label(_load_merged_sheets(spark, sf_dir))


def weak_precision_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each weak label's precision."""
    return agreement.precision_intervals(_load_merged_sheets(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the recorded weak labels, using human labels as ground truth."""
    return (
        _evaluate_weak_labels(spark, sf_dir)
        .scores_frame(spark, with_averages=True)
        .drop("predicted", "correct")
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix of human labels against recorded weak labels."""
    return _evaluate_weak_labels(spark, sf_dir).confusion_frame(spark)


def complaint_prevalence_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each label's true prevalence in the store from the annotations."""
    annotations = table(spark, sf_dir, "human_labels")
    rules = load_current_rules(spark, sf_dir)
    return agreement.estimate_prevalence(
        load_labeled_store(spark, sf_dir), annotations, rules
    )


def _load_merged_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sheet_checks.merge_sheets(*load_returned_and_issued_sheets(spark, sf_dir))


def _evaluate_weak_labels(spark: SparkSession, sf_dir: str) -> Evaluation:
    return Evaluation.of(
        filter_supported_annotations(_load_merged_sheets(spark, sf_dir)),
        "human_label",
        "weak_label",
    )
