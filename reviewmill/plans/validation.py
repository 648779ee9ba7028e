"""Validate returned annotation sheets, merge them with their metadata, and evaluate the weak labels."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmill.bounded import collect_bounded, count_by
from reviewmill.errors import DataError
from reviewmill.functions.measures import total
from reviewmill.labels import ABSTAIN, CONFLICT, HUMAN_LABELS, LABELED
from reviewmill.operators.agreement import precision_by_label
from reviewmill.operators.joins import prepare_lookup
from reviewmill.operators.sampling import DEFAULT_SAMPLING_DESIGN
from reviewmill.operators.sheet_checks import (
    find_ambiguous_annotations,
    compute_sheet_verdicts,
    list_findings,
    merge_sheets,
    compute_id_stats,
)
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA
from reviewmill.session import run_concurrently
from reviewmill.sources.parquet import Source, write_table
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.sheets import (
    is_csv,
    read_sheets,
    parse_csv_sheets,
    write_sheets,
)
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import cached

log = logging.getLogger(__name__)

UNKNOWN = "UNKNOWN"

_FINDINGS_IN_MESSAGE = 20


@dataclass(frozen=True)
class AgreementReport:
    """Agreement between weak and human labels on the sheets that passed validation.

    Weak labels outside the allowed human labels and unrecognized statuses are counted as UNKNOWN. The merged
    sheets keep the original values.
    """

    human_labels: Counter[str]
    statuses: Counter[str | None]
    human_labels_by_status: dict[str | None, Counter[str]]
    precision: list[Row]


@dataclass(frozen=True)
class ValidationResult:
    """Per-sheet verdicts, all invalid ids and labels, and agreement metrics for the sheets that passed."""

    verdicts: DataFrame
    findings: DataFrame
    passed_sheets: int
    failed_sheets: int
    agreement: AgreementReport

    def raise_for_failures(self) -> None:
        """Raise DataError if any sheet failed, listing the first findings, or if there are no sheets."""
        if self.failed_sheets:
            sheets = (
                self.verdicts.filter(~F.col("passed"))
                .orderBy("sheet_id")
                .take(_FINDINGS_IN_MESSAGE)
            )
            findings = self.findings.orderBy("sheet_id", "fault", "value").take(
                _FINDINGS_IN_MESSAGE
            )
            details = "\n".join(str(row.asDict()) for row in sheets + findings)
            raise DataError(
                f"Sheets that failed validation: {self.failed_sheets}\n{details}"
            )
        if not self.passed_sheets:
            raise DataError("The sheets have no rows")


@dataclass(frozen=True)
class FileCheckResult:
    """Per-file verdicts with counts or a rejection reason, and the cells that don't match their column's type."""

    files: DataFrame
    bad_cells: DataFrame
    raise_for_refusals: Callable[[], None]


def check_sheet_files(
    spark: SparkSession, paths: str | Sequence[str], output: str
) -> FileCheckResult:
    """Parse returned CSV files and publish ``files`` and ``bad_cells``. A rejected file does not block the others."""
    parsed = parse_csv_sheets(spark, paths, ANNOTATION_SHEET_SCHEMA)
    file_stats = parsed.rows.groupBy("path").agg(
        F.count("*").alias("rows_read"),
        F.count_distinct("review_id").alias("review_ids"),
        F.sum(F.length("cleaned_review_text")).alias("text_chars"),
    )
    bad_cell_counts = parsed.bad_cells.groupBy("path").agg(
        F.count("*").alias("bad_cells")
    )
    is_accepted = F.isnull("reason")
    counts = [
        F.when(is_accepted, F.zeroifnull(name)).alias(name)
        for name in (*file_stats.columns[1:], "bad_cells")
    ]
    files = parsed.files.join(file_stats, "path", "left").join(
        bad_cell_counts, "path", "left"
    )
    tables = {
        "files": files.select(
            "path", "sheet_id", is_accepted.alias("accepted"), *counts, "reason"
        )
    }
    tables["bad_cells"] = parsed.bad_cells
    with PublishedOutput(Storage(spark), output).replacing() as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")
    files, bad_cells = (
        spark.read.schema(df.schema).parquet(f"{output}/{name}")
        for name, df in tables.items()
    )
    log.info(
        "Files by whether they were accepted: %s; bad cells: %d",
        count_by(files, "accepted"),
        bad_cells.count(),
    )
    return FileCheckResult(files, bad_cells, parsed.raise_for_refusals)


def validate_sheets(
    spark: SparkSession,
    returned: Source,
    issued: Source,
    output: str,
    expected_rows: int = DEFAULT_SAMPLING_DESIGN.rows,
) -> ValidationResult:
    """Validate each returned sheet against its metadata. A failed sheet does not block the others.

    The output directory contains ``verdicts`` and ``findings`` as Parquet, and under ``merged`` one CSV file per
    passing sheet, with the weak labels added. A rejected file or a cell of the wrong type fails its sheet.
    """
    annotations, annotation_errors = _read_sheets_with_findings(
        spark, returned, ANNOTATION_SHEET_SCHEMA
    )
    metadata, metadata_errors = _read_sheets_with_findings(
        spark, issued, METADATA_SHEET_SCHEMA
    )
    with (
        PublishedOutput(Storage(spark), output).replacing() as staging_path,
        cached(compute_id_stats(annotations, metadata)) as id_stats,
        cached(merge_sheets(annotations, metadata)) as all_merged,
    ):
        verdicts, findings = compute_sheet_verdicts(
            id_stats, all_merged, expected_rows
        ), list_findings(annotations, id_stats)
        for parse_errors in (*annotation_errors, *metadata_errors):
            verdicts, findings = _mark_corrupt_sheets_failed(
                verdicts, parse_errors
            ), findings.unionByName(parse_errors, allowMissingColumns=True)
        staged_verdicts, staged_findings = run_concurrently(
            spark,
            [
                lambda: write_table(verdicts, f"{staging_path}/verdicts"),
                lambda: write_table(findings, f"{staging_path}/findings"),
            ],
        )
        is_passed = F.col("passed")
        passed_count, failed_count, annotation_count = staged_verdicts.agg(
            F.count_if(is_passed),
            F.count_if(~is_passed),
            total("human_rows", is_passed),
        ).first()
        passed_sheet_ids = prepare_lookup(
            staged_verdicts.filter(is_passed).select("sheet_id"), at_most=passed_count
        )
        merged = all_merged.join(passed_sheet_ids, "sheet_id", "left_semi")
        _, agreement = run_concurrently(
            spark,
            [
                lambda: write_sheets(merged, f"{staging_path}/merged"),
                lambda: _measure_agreement(merged),
            ],
        )
        if agreement.statuses.total() != annotation_count:
            raise DataError(
                f"Merging turned {annotation_count} annotations into {agreement.statuses.total()}"
            )

    log.info("Sheets that passed: %d", passed_count)
    if failed_count:
        log.warning(
            "Sheets that failed: %d; their faults are listed in %s/findings",
            failed_count,
            output,
        )
    return ValidationResult(
        spark.read.schema(staged_verdicts.schema).parquet(f"{output}/verdicts"),
        spark.read.schema(staged_findings.schema).parquet(f"{output}/findings"),
        passed_count,
        failed_count,
        agreement,
    )


def publish_merged(
    spark: SparkSession, returned: Source, issued: Source, output: str
) -> DataFrame:
    """Merge all sheets row by row, valid or not. Publish ``merged`` and the ``ambiguous`` rows excluded from it."""
    annotations = read_sheets(spark, returned, ANNOTATION_SHEET_SCHEMA)
    metadata = read_sheets(spark, issued, METADATA_SHEET_SCHEMA)
    merged = merge_sheets(annotations, metadata)
    with PublishedOutput(Storage(spark), output).replacing() as staging_path:
        annotation_count, merged_count, ambiguous_count = run_concurrently(
            spark,
            [
                annotations.count,
                lambda: write_table(merged, f"{staging_path}/merged").count(),
                lambda: write_table(
                    find_ambiguous_annotations(annotations, metadata),
                    f"{staging_path}/ambiguous",
                ).count(),
            ],
        )
        if merged_count + ambiguous_count != annotation_count:
            raise DataError(
                f"Of {annotation_count} annotations, {merged_count} were merged and {ambiguous_count} set aside"
            )
    log.info(
        "Annotations merged: %d; set aside as ambiguous: %d",
        merged_count,
        ambiguous_count,
    )
    return spark.read.schema(merged.schema).parquet(f"{output}/merged")


def _read_sheets_with_findings(
    spark: SparkSession, source: Source, schema: StructType
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sheet rows and, for CSV sources, findings for any parse errors."""
    if not is_csv(source):
        return read_sheets(spark, source, schema), []
    parsed = parse_csv_sheets(spark, source, schema)
    files_per_sheet = parsed.files.groupBy("sheet_id").agg(
        F.min("path"), F.max("path"), F.count("*").alias("files")
    )
    for sheet_id, first_path, last_path, _ in files_per_sheet.filter("files > 1").take(
        1
    ):
        raise DataError(
            f"{first_path} and {last_path} are both sheet {sheet_id}; give each its own sheet_id=N, or its own path"
        )
    rejected_files = parsed.files.dropna(subset="reason").select(
        "sheet_id",
        F.lit("refused").alias("fault"),
        F.concat_ws(": ", "path", "reason").alias("value"),
    )
    error_message = F.format_string(
        "not a number in record %d of %s", "record", "path"
    ).alias("fault")
    type_errors = parsed.bad_cells.select(
        "sheet_id", error_message, "column_name", "value"
    )
    return parsed.rows.select("sheet_id", *schema.names), [
        type_errors.unionByName(rejected_files, allowMissingColumns=True)
    ]


def _mark_corrupt_sheets_failed(
    verdicts: DataFrame, parse_errors: DataFrame
) -> DataFrame:
    corrupt_sheets = parse_errors.select(
        "sheet_id", F.lit(True).alias("damaged")
    ).distinct()
    is_well_formed = F.isnull("damaged")
    count_columns = verdicts.drop("sheet_id", "passed", "agreement").columns
    overrides = {
        "passed": is_well_formed & F.col("passed"),
        "agreement": F.when(is_well_formed, F.col("agreement")),
    }
    return (
        verdicts.join(corrupt_sheets, "sheet_id", "full")
        .fillna(0, count_columns)
        .withColumns(overrides)
        .drop("damaged")
    )


def _measure_agreement(merged: DataFrame) -> AgreementReport:
    def replace_unknown(name: str, *allowed_values: str) -> Column:
        return (
            F.when(~F.col(name).isin(*allowed_values), UNKNOWN)
            .otherwise(F.col(name))
            .alias(name)
        )

    status_column = replace_unknown("weak_label_status", LABELED, ABSTAIN, CONFLICT)
    merged = merged.select(
        "human_label", replace_unknown("weak_label", *HUMAN_LABELS), status_column
    )
    by_status = defaultdict(Counter)
    for (status, label), row_count in count_by(
        merged, "weak_label_status", "human_label"
    ).items():
        by_status[status][label] = row_count
    agreement = AgreementReport(
        human_labels=sum(by_status.values(), Counter()),
        statuses=Counter(
            {status: label_counts.total() for status, label_counts in by_status.items()}
        ),
        human_labels_by_status=dict(by_status),
        precision=sorted(collect_bounded(precision_by_label(merged), "weak labels")),
    )
    log.info(
        "Human labels: %s; weak-label statuses: %s",
        agreement.human_labels,
        agreement.statuses,
    )
    for status, label_counts in by_status.items():
        log.info("Human labels of %s rows: %s", status, label_counts)
    for row in agreement.precision:
        log.info("Weak-label precision: %s", row.asDict())
    return agreement
