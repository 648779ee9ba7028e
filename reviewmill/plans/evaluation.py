"""Build an evaluation set from completed annotation sheets and evaluate saved models against it."""

import json
import logging
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.errors import DataError
from reviewmill.functions.measures import total
from reviewmill.functions.outcomes import human_label_error
from reviewmill.model.classifier import Classifier
from reviewmill.operators.metrics import Evaluation, confusion_matrix_keys
from reviewmill.operators.runs import get_latest_values
from reviewmill.operators.sheet_checks import resolve_majority_labels
from reviewmill.schemas import (
    ANNOTATION_SHEET_SCHEMA,
    EVALUATION_ROW_SCHEMA,
    METADATA_SHEET_SCHEMA,
)
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.parquet import Source, write_table
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.run_log import Run, RunLog
from reviewmill.sources.sheets import read_sheets
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import temporary_table

log = logging.getLogger(__name__)

EVALUATION_SET = "evaluation.parquet"
DISPUTED_REVIEWS = "disputed.parquet"

_RUN_FIELDS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "name": pa.string(), "value": pa.string()})
)


@dataclass(frozen=True)
class FrozenEvaluationSet:
    """All reviews with at least one vote, including disputed ones, and the number of annotations with no valid vote."""

    reviews: DataFrame
    rows_without_vote: int


def freeze_evaluation(
    spark: SparkSession,
    annotation_sheets: Source,
    metadata_sheets: Source,
    output_path: str,
) -> FrozenEvaluationSet:
    """Publish one human label per review, chosen by majority vote across all sheets.

    The output contains ``evaluation.parquet``, which jobs accept in place of sheets, and ``disputed.parquet``, with
    the votes that need manual resolution. Keep using the original sheets to exclude reviews from training, since
    they contain more reviews.
    """
    annotations = read_sheets(spark, annotation_sheets, ANNOTATION_SHEET_SCHEMA)
    votes = resolve_majority_labels(
        annotations, read_sheets(spark, metadata_sheets, METADATA_SHEET_SCHEMA)
    )
    with temporary_table(votes) as saved_votes, PublishedOutput(
        Storage(spark), output_path
    ).replacing() as staging_path:
        resolved = write_table(
            saved_votes.filter(~F.col("disputed")), f"{staging_path}/{EVALUATION_SET}"
        )
        write_table(
            saved_votes.filter("disputed"), f"{staging_path}/{DISPUTED_REVIEWS}"
        )
        checks = (
            F.count("*"),
            F.count_distinct("review_id"),
            F.count(human_label_error()),
        )
        row_count, id_count, invalid_count = resolved.agg(*checks).first()
        if row_count != id_count or invalid_count:
            raise DataError(
                f"The evaluation set has {row_count - id_count} repeated reviews and {invalid_count} labels not allowed"
            )
        rows_without_vote = (
            annotations.count() - saved_votes.agg(total("votes")).first()[0]
        )
    log.info(
        "Reviews in the evaluation set: %d; returned rows that gave no vote: %d",
        row_count,
        rows_without_vote,
    )
    paths = [f"{output_path}/{name}" for name in (EVALUATION_SET, DISPUTED_REVIEWS)]
    return FrozenEvaluationSet(
        spark.read.schema(votes.schema).parquet(*paths), rows_without_vote
    )


def evaluate_run(
    spark: SparkSession, runs_path: str, run_id: str, evaluation: Source
) -> DataFrame:
    """Evaluate a logged run's saved model on each sheet, and append the metrics and reports to that run.

    Returns sheet_id, run_id, human_rows, human_accuracy and human_macro_f1 as logged. Fields are named
    ``sheet_id=N/<name>``. A sheet with no labels known to the model scores NaN in the log and null in the result.
    """
    run_log = RunLog(spark, runs_path)
    run, classifier = _load_run(spark, run_log, run_id)
    predictions = classifier.predict(
        read_sheets(spark, evaluation, EVALUATION_ROW_SCHEMA).drop("review_id")
    )
    cells = predictions.groupBy(
        "sheet_id", *confusion_matrix_keys("human_label", "predicted_label")
    ).count()
    confusion_matrices = cells.groupBy("sheet_id").agg(
        F.collect_list(F.struct(*cells.columns[1:])).alias("cells")
    )

    reports_path = run_log.artifact_path(run, f"evaluation/{uuid.uuid4().hex}")
    field_name = F.format_string("sheet_id=%d/%s", "sheet_id", "name")
    is_artifact = F.col("kind") == "artifact"
    add_package_to_worker_path(spark)
    with temporary_table(
        confusion_matrices.select(
            "sheet_id", F.inline(_run_fields_column(F.col("cells")))
        )
    ) as fields:
        fields.filter(is_artifact).drop("kind").write.partitionBy(
            "sheet_id", "name"
        ).text(reports_path)
        artifact_path = F.format_string(
            "%s/sheet_id=%d/name=%s", F.lit(reports_path), "sheet_id", "name"
        )
        run_log.record_fields(
            run,
            fields.select(
                "kind",
                field_name,
                F.when(is_artifact, artifact_path).otherwise(F.col("value")),
            ),
        )

    latest_values = get_latest_values(run_log.read().filter(F.col("run_id") == run_id))
    sheet_id = (
        F.regexp_extract("field_name", r"^sheet_id=(-?\d+)/", 1)
        .try_cast("long")
        .alias("sheet_id")
    )

    def get_metric(name: str, data_type: str) -> Column:
        value = F.max(
            F.when(F.col("field_name").endswith(f"/{name}"), F.col("field_value"))
        )
        return F.nullif(value, F.lit("NaN")).cast(data_type).alias(name)

    metrics = (
        get_metric("human_rows", "long"),
        get_metric("human_accuracy", "double"),
        get_metric("human_macro_f1", "double"),
    )
    in_current_evaluation = F.bool_or(
        F.col("field_value").startswith(reports_path)
    ).alias("just_now")
    return (
        latest_values.groupBy(sheet_id, "run_id")
        .agg(*metrics, in_current_evaluation)
        .filter("just_now")
        .drop("just_now")
    )


def _load_run(
    spark: SparkSession, run_log: RunLog, run_id: str
) -> tuple[Run, Classifier]:
    run_records = run_log.read().filter(F.col("run_id") == run_id)
    model_record = (
        get_latest_values(run_records)
        .filter("kind = 'artifact' AND field_name = 'model'")
        .first()
    )
    if model_record is None:
        raise DataError(
            f"The log has no run {run_id}"
            if run_records.isEmpty()
            else f"Run {run_id} recorded no model"
        )
    if not Storage(spark).exists(f"{model_record.field_value}/model.json"):
        raise DataError(
            f"The model of run {run_id} is no longer at {model_record.field_value}"
        )
    return Run(model_record.run_name, run_id), Classifier.load(
        spark, model_record.field_value
    )


def _run_fields_column(cells: Column) -> Column:
    @F.arrow_udf("array<struct<kind: string, name: string, value: string>>")
    def evaluate_sheets(sheets: pa.Array) -> pa.Array:
        results = (
            Evaluation.from_cells(cell.values() for cell in sheet)
            for sheet in sheets.to_pylist()
        )
        return pa.array(
            [_to_run_fields(result.supported()) for result in results], _RUN_FIELDS_TYPE
        )

    return evaluate_sheets(cells)


def _to_run_fields(result: Evaluation) -> list[tuple[str, str, str]]:
    def format_metric(value: float) -> str:
        return np.format_float_positional(value, trim="0") if result.rows else "NaN"

    return [
        ("metric", "human_rows", str(result.rows)),
        ("metric", "human_accuracy", format_metric(result.accuracy)),
        ("metric", "human_macro_f1", format_metric(result.macro_f1)),
        ("artifact", "classification_report.txt", result.report_text()),
        ("artifact", "classification_report.json", json.dumps(result.report())),
        ("artifact", "confusion_matrix.json", json.dumps(result.confusion())),
    ]
