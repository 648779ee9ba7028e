"""Validate completed annotation sheets against the metadata saved when they were issued, and merge the two.

Sheets are edited by hand, so any id may be duplicated, missing or null. Ids are aggregated before any join, so
duplicates cannot cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.measures import total
from reviewmill.functions.outcomes import has_status, human_label_error, labels_agree
from reviewmill.labels import HUMAN_LABELS, LABELED
from reviewmill.operators.joins import join_null_safe
from reviewmill.operators.sampling import DEFAULT_SAMPLING_DESIGN

_ROW_KEY = ("sheet_id", "annotation_id", "review_id")
_ID_COLUMNS = ("annotation_id", "review_id")
_ANSWER_COLUMNS = ("cleaned_review_text", "rating", "human_label", "notes")
_WEAK_COLUMNS = ("weak_label", "weak_label_status")

# Maps each table's name, as shown in reports, to its row count column.
_COUNT_COLUMN_BY_TABLE = {
    "human_labels": "human_rows",
    "sheet_metadata": "metadata_rows",
}


def find_invalid_labels(annotations: DataFrame) -> DataFrame:
    """Return the annotations with a missing or invalid label."""
    checked = annotations.select(
        *_ROW_KEY, "human_label", human_label_error().alias("fault")
    )
    return checked.filter(F.isnotnull("fault"))


def find_duplicate_ids(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the annotation and review ids duplicated within a sheet in either table. Nulls compare as equal."""
    table_counts = [
        F.struct(
            F.lit(table).alias("table_name"), F.col(count_col).alias("occurrences")
        )
        for table, count_col in _COUNT_COLUMN_BY_TABLE.items()
    ]
    return (
        _count_id_occurrences(annotations, metadata, _ID_COLUMNS)
        .select("*", F.inline(F.array(*table_counts)))
        .filter(F.col("occurrences") > 1)
        .select("table_name", "sheet_id", "column_name", "key_value", "occurrences")
    )


def find_unmatched_reviews(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each sheet's review ids found in only one table, with the missing count per sheet and table."""
    unmatched = (
        _count_id_occurrences(annotations, metadata, ["review_id"])
        .select(
            "sheet_id",
            F.col("key_value").alias("review_id"),
            _missing_from().alias("missing_from"),
        )
        .filter(F.isnotnull("missing_from"))
    )
    missing_counts = unmatched.groupBy("sheet_id", "missing_from").agg(
        F.count("*").alias("sheet_missing")
    )
    return join_null_safe(
        unmatched, missing_counts, ["sheet_id", "missing_from"], "left"
    )


def compute_id_stats(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count occurrences and label errors per sheet and id, for ``list_findings`` and ``compute_sheet_verdicts``."""
    return _count_id_occurrences(
        annotations,
        metadata,
        _ID_COLUMNS,
        missing_labels=F.count_if(
            F.col("is_returned") & (human_label_error() == "missing")
        ),
        invalid_labels=F.count_if(human_label_error() == "invalid"),
    )


def list_findings(annotations: DataFrame, id_stats: DataFrame) -> DataFrame:
    """Return all id and label errors as sheet_id, fault, column_name, value and, for labels, annotation_id."""
    checks = [
        F.when(F.col(count_col) > 1, f"repeated in {table}")
        for table, count_col in _COUNT_COLUMN_BY_TABLE.items()
    ]
    checks.append(
        F.when(
            F.col("column_name") == "review_id",
            F.concat(F.lit("absent from "), _missing_from()),
        )
    )
    id_errors = id_stats.select(
        "sheet_id",
        F.explode(F.array(*checks)).alias("fault"),
        "column_name",
        F.col("key_value").alias("value"),
    )
    label_errors = find_invalid_labels(annotations).select(
        "sheet_id",
        "fault",
        F.lit("human_label").alias("column_name"),
        F.col("human_label").alias("value"),
        "annotation_id",
    )
    return id_errors.filter(F.isnotnull("fault")).unionByName(
        label_errors, allowMissingColumns=True
    )


def compute_sheet_verdicts(
    id_stats: DataFrame,
    merged: DataFrame,
    expected_rows: int = DEFAULT_SAMPLING_DESIGN.rows,
) -> DataFrame:
    """Return each sheet's row and error counts, whether it passed validation, and if so its weak label agreement."""
    is_review_id = F.col("column_name") == "review_id"
    duplicate_count = sum(
        F.greatest(F.col(count_col) - 1, F.lit(0))
        for count_col in _COUNT_COLUMN_BY_TABLE.values()
    )
    sheet_stats = id_stats.groupBy("sheet_id").agg(
        total("human_rows", is_review_id).alias("human_rows"),
        total("metadata_rows", is_review_id).alias("metadata_rows"),
        F.sum(duplicate_count).alias("repeated_ids"),
        total("missing_labels", is_review_id).alias("missing_labels"),
        total("invalid_labels", is_review_id).alias("invalid_labels"),
        F.count_if(is_review_id & _missing_from().isNotNull()).alias(
            "unmatched_reviews"
        ),
    )
    is_complete = (F.col("human_rows") == expected_rows) & (
        F.col("metadata_rows") == expected_rows
    )
    has_no_errors = (
        F.greatest(
            "repeated_ids", "missing_labels", "invalid_labels", "unmatched_reviews"
        )
        == 0
    )
    agreement = (
        merged.filter(has_status(LABELED))
        .groupBy("sheet_id")
        .agg(F.avg(labels_agree().cast("double")).alias("agreement"))
    )
    return (
        sheet_stats.withColumn("passed", is_complete & has_no_errors)
        .join(agreement, "sheet_id", "left")
        .withColumn("agreement", F.when(F.col("passed"), F.col("agreement")))
    )


def merge_sheets(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the recorded weak label and status to each annotation, or nulls if there is no match.

    The merge is one-to-one: annotations whose key is duplicated in either table are excluded.
    """
    has_ids = F.isnotnull("annotation_id") & F.isnotnull("review_id")
    # Each retained key has at most one row per table, so max() returns that row's value.
    value_aggs = [F.max(name).alias(name) for name in _ANSWER_COLUMNS]
    value_aggs += [F.when(has_ids, F.max(name)).alias(name) for name in _WEAK_COLUMNS]
    merged = (
        _union_sheets(annotations, metadata)
        .groupBy(*reversed(_ROW_KEY))
        .agg(*_side_counts(), *value_aggs)
    )
    return merged.filter((F.col("human_rows") > 0) & ~_is_duplicate()).select(
        *_ROW_KEY, *_ANSWER_COLUMNS, *_WEAK_COLUMNS
    )


def find_ambiguous_annotations(
    annotations: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the annotations that ``merge_sheets`` excludes because of duplicate keys."""
    key_counts = (
        _union_sheets(annotations, metadata).groupBy(*_ROW_KEY).agg(*_side_counts())
    )
    return join_null_safe(
        annotations,
        key_counts.filter(_is_duplicate()).select(*_ROW_KEY),
        _ROW_KEY,
        "left_semi",
    )


def resolve_majority_labels(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each review's strict majority label, or flag it as ``disputed``, along with its text as first issued.

    An annotation counts as a vote if its label is valid and its key occurs exactly once in each table.
    """
    issued_review = F.struct("cleaned_review_text", "rating", "sheet_id").alias("issue")
    annotation_rows = annotations.select(
        *_ROW_KEY, "human_label", F.lit(True).alias("is_returned")
    )
    metadata_rows = metadata.select(
        *_ROW_KEY, issued_review, F.lit(False).alias("is_returned")
    )
    vote_counts = [
        F.struct(F.lit(label), F.count_if(F.col("human_label") == label))
        for label in HUMAN_LABELS
    ]
    majority = F.map_keys(
        F.map_filter("votes_by_label", lambda _, votes: 2 * votes > F.col("votes"))
    )
    return (
        annotation_rows.unionByName(metadata_rows, allowMissingColumns=True)
        .dropna(subset=list(_ROW_KEY))
        .groupBy(*_ROW_KEY)
        .agg(
            *_side_counts(),
            F.max("human_label").alias("human_label"),
            F.max("issue").alias("issue"),
        )
        .filter(
            (F.col("human_rows") == 1)
            & (F.col("metadata_rows") == 1)
            & F.col("human_label").isin(*HUMAN_LABELS)
        )
        .groupBy("review_id")
        .agg(
            F.min_by("issue", F.struct("sheet_id", "annotation_id")).alias("first"),
            F.count("*").alias("votes"),
            F.map_from_entries(F.array(*vote_counts)).alias("votes_by_label"),
        )
        .select(
            "review_id",
            "first.cleaned_review_text",
            "first.rating",
            F.get(majority, 0).alias("human_label"),
            (F.size(majority) == 0).alias("disputed"),
            "votes",
            F.array_max(F.map_values("votes_by_label")).alias("top_votes"),
            F.col("first.sheet_id").alias("first_sheet_id"),
            F.map_filter("votes_by_label", lambda _, votes: votes > 0).alias(
                "votes_by_label"
            ),
        )
    )


def _union_sheets(annotations: DataFrame, metadata: DataFrame) -> DataFrame:
    annotation_rows = annotations.select(
        *_ROW_KEY, *_ANSWER_COLUMNS, F.lit(True).alias("is_returned")
    )
    metadata_rows = metadata.select(
        *_ROW_KEY, *_WEAK_COLUMNS, F.lit(False).alias("is_returned")
    )
    return annotation_rows.unionByName(metadata_rows, allowMissingColumns=True)


def _count_id_occurrences(
    annotations: DataFrame,
    metadata: DataFrame,
    columns: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Count the occurrences of each value of each id column, per sheet and table."""
    id_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("key_value"),
        )
        for name in columns
    ]
    return (
        _union_sheets(annotations, metadata)
        .select("*", F.inline(F.array(*id_structs)))
        .groupBy("sheet_id", "column_name", "key_value")
        .agg(*_side_counts(), *[agg.alias(name) for name, agg in extra_aggs.items()])
    )


def _side_counts() -> list[Column]:
    is_annotation = F.col("is_returned")
    return [
        F.count_if(is_annotation).alias("human_rows"),
        F.count_if(~is_annotation).alias("metadata_rows"),
    ]


def _is_duplicate() -> Column:
    return F.greatest(*_COUNT_COLUMN_BY_TABLE.values()) > 1


def _missing_from() -> Column:
    return F.coalesce(
        *[
            F.when(F.col(count_col) == 0, table)
            for table, count_col in _COUNT_COLUMN_BY_TABLE.items()
        ]
    )
