"""Run all pipeline stages as a single resumable job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewmill.bounded import create_local_dataframe
from reviewmill.model.training import UNWEIGHTED
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import preprocess
from reviewmill.operators.training_set import (
    compare_versions,
    fingerprint_training_rows,
)
from reviewmill.plans.baseline import BaselineRun, train_baseline
from reviewmill.plans.ingest import ingest
from reviewmill.plans.labeling import publish_labeled
from reviewmill.plans.preprocess import publish_processed
from reviewmill.plans.training_set import publish_training_set
from reviewmill.plans.updates import apply_loads, get_review_store, init_store
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, select_fields
from reviewmill.sources.parquet import Source
from reviewmill.sources.provenance import (
    is_up_to_date,
    write_provenance_marker,
    source_digest,
)
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.sheets import read_sheets
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import materialize, temporary_table

log = logging.getLogger(__name__)

STAGES = ("canonical", "processed", "labeled", "training")


def build_training_set(
    spark: SparkSession,
    catalogue: Source,
    reviews: Source,
    evaluation: Source,
    folder: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Ingest, preprocess, label and select reviews, publishing each stage under ``folder``. Return the training set.

    A rerun on the same folder skips any stage already published from the same files, rules and sheets.
    """
    canonical_path, processed_path, labeled_path, training_path = paths = [
        f"{folder}/{stage}" for stage in STAGES
    ]
    evaluation_ids = _read_evaluation_ids(spark, evaluation)
    steps = [
        lambda: ingest(spark, catalogue, reviews, canonical_path).count(),
        lambda: publish_processed(spark, canonical_path, processed_path).count(),
        lambda: publish_labeled(
            spark, processed_path, labeled_path, 0, rules
        ).by_status.total(),
        lambda: publish_training_set(
            spark, labeled_path, evaluation_ids, training_path
        ).rows,
    ]
    digests = [source_digest(spark, catalogue), source_digest(spark, reviews)]
    stage_inputs = [
        digests,
        digests,
        [*digests, *rules],
        [*digests, *rules, source_digest(spark, evaluation_ids)],
    ]
    storage = Storage(spark)
    for path, step, inputs in zip(paths, steps, stage_inputs, strict=True):
        if is_up_to_date(storage, path, inputs):
            log.info(
                "Kept from an earlier run, with %d rows: %s",
                spark.read.parquet(path).count(),
                path,
            )
        else:
            log.info("Built, with %d rows: %s", step(), path)
            write_provenance_marker(storage, path, inputs)
    return spark.read.parquet(training_path)


def refresh_training(
    spark: SparkSession,
    canonical: Source,
    updates: Source | None,
    evaluation: Source | None,
    folder: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Apply new loads to ``<folder>/store`` and build or refresh the training set in ``<folder>/training``.

    The training set is reused only if the store, rules and evaluation ids are unchanged. Returns the change type
    of each review in the previous or current version.
    """
    storage = Storage(spark)
    store = get_review_store(spark, f"{folder}/store")
    training_path = f"{folder}/training"
    evaluation_ids = _read_evaluation_ids(spark, evaluation)
    init_store(spark, canonical, store.path)
    if updates is not None:
        apply_loads(spark, updates, store.path)

    def snapshot_fingerprints() -> DataFrame:
        return materialize(fingerprint_training_rows(spark.read.parquet(training_path)))

    old = (
        snapshot_fingerprints()
        if PublishedOutput(storage, training_path).is_published()
        else None
    )
    inputs = [*store.tags(), *rules, source_digest(spark, evaluation_ids)]
    if not is_up_to_date(storage, training_path, inputs):
        with temporary_table(
            add_weak_labels(preprocess(store.read()), rules)
        ) as labeled:
            publish_training_set(spark, labeled, evaluation_ids, training_path)
        write_provenance_marker(storage, training_path, inputs)
    new = snapshot_fingerprints()
    return compare_versions(
        new.limit(0) if old is None else old, new, evaluation_ids.dropna().distinct()
    )


def build_model(
    spark: SparkSession,
    catalogue: Source,
    reviews: Source,
    evaluation: Source,
    folder: str,
    rules: RuleSet = DEFAULT_RULES,
) -> BaselineRun:
    """Build the training set, train the unweighted model, evaluate it on human labels and log to ``<folder>/runs``."""
    training = build_training_set(spark, catalogue, reviews, evaluation, folder, rules)
    (run,) = train_baseline(spark, training, evaluation, f"{folder}/runs", [UNWEIGHTED])
    return run


def _read_evaluation_ids(spark: SparkSession, evaluation: Source | None) -> DataFrame:
    schema = select_fields(ANNOTATION_SHEET_SCHEMA, "review_id")
    if evaluation is None:
        return create_local_dataframe(spark, [], schema)
    return read_sheets(spark, evaluation, schema).select("review_id")
