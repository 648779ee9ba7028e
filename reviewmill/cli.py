"""Run one of the batch jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reviewmill.bounded import count_by
from reviewmill.errors import DataError
from reviewmill.operators.runs import compare_runs
from reviewmill.operators.sampling import DEFAULT_SAMPLING_DESIGN, SamplingDesign
from reviewmill.plans.annotation import issue_sheet
from reviewmill.plans.baseline import train_baseline
from reviewmill.plans.end_to_end import build_model, refresh_training
from reviewmill.plans.evaluation import evaluate_run, freeze_evaluation
from reviewmill.plans.ingest import ingest, ingest_shards
from reviewmill.plans.inspection import inspect
from reviewmill.plans.labeling import publish_labeled
from reviewmill.plans.preprocess import publish_processed
from reviewmill.plans.scoring import publish_predictions
from reviewmill.plans.training_set import publish_training_set
from reviewmill.plans.updates import apply_loads, init_store
from reviewmill.plans.validation import check_sheet_files, validate_sheets
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.session import build_session
from reviewmill.sources.publishing import publish
from reviewmill.sources.run_log import RunLog
from reviewmill.sources.shards import audit_shards, read_shards

log = logging.getLogger(__name__)

_PATHS = {"required": True, "nargs": "+", "metavar": "PATH"}
_PATH = {"required": True, "metavar": "PATH"}

_OPTIONS = {
    "catalogue": _PATHS | {"help": "product metadata: Parquet files, folders or globs"},
    "reviews": _PATHS | {"help": "raw reviews: Parquet files, folders or globs"},
    "input": _PATH | {"help": "the Parquet dataset of the previous stage"},
    "updates": _PATHS | {"help": "canonical reviews with a loaded_at column"},
    "returned": _PATHS
    | {"help": "sheets as annotators returned them: CSV, or paths ending in .parquet"},
    "issued": _PATHS | {"help": "the metadata sheets that were kept back"},
    "output": _PATH | {"help": "the folder to publish"},
    "runs": _PATH | {"help": "the folder of the run log"},
    "model": _PATH | {"help": "a saved model"},
    "rules": {
        "metavar": "PATH",
        "help": "a Parquet table of rules to use instead of the standard ones",
    },
    "earlier": {
        "nargs": "+",
        "default": (),
        "metavar": "PATH",
        "help": "sheets whose reviews aren't drawn again",
    },
    "full": {
        "action": "store_true",
        "help": "make the global draw from reviews that no stratum has drawn",
    },
    "run-id": {
        "required": True,
        "help": "the recorded run whose saved model is tested",
    },
    "sheet-id": {
        "type": int,
        "help": "a number for the file names, by which the two sides are paired later",
    },
    "seed": {"type": int, "default": DEFAULT_SAMPLING_DESIGN.seed},
    "sample-size": {
        "type": int,
        "default": 10,
        "help": "examples to show for each label",
    },
    "expected-rows": {
        "type": int,
        "default": DEFAULT_SAMPLING_DESIGN.rows,
        "help": "the rows of a complete sheet",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return its exit code: 0 on success, 1 on a ``DataError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = (
        {"spark.driver.memory": arguments.driver_memory}
        if arguments.driver_memory
        else {}
    )
    try:
        arguments.run(
            build_session(f"reviewmill-{arguments.job}", arguments.master, spark_conf),
            arguments,
        )
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--driver-memory", help="such as 4g, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, *options: str, optional: Sequence[str] = ()
    ) -> None:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
        for option in optional:
            job_parser.add_argument(
                f"--{option}", **_OPTIONS[option] | {"required": False}
            )

    add_job("ingest", _ingest, "catalogue", "reviews", "output")
    add_job("audit-shards", _audit_shards, "reviews", "output")
    add_job("ingest-shards", _ingest_shards, "catalogue", "reviews", "output")
    add_job("inspect", _inspect, "input")
    add_job("upsert", _upsert, "input", "updates", "output")
    add_job("preprocess", _preprocess, "input", "output")
    add_job("label", _label, "input", "output", "rules", "sample-size")
    add_job(
        "issue-sheet",
        _issue_sheet,
        "input",
        "output",
        "earlier",
        "full",
        "seed",
        "sheet-id",
    )
    add_job("receive-sheets", _receive_sheets, "returned", "output")
    add_job(
        "validate-sheets",
        _validate_sheets,
        "returned",
        "issued",
        "output",
        "expected-rows",
    )
    add_job("freeze-evaluation", _freeze_evaluation, "returned", "issued", "output")
    add_job("training-set", _training_set, "input", "returned", "output")
    add_job(
        "refresh",
        _refresh,
        "input",
        "output",
        "rules",
        optional=("updates", "returned"),
    )
    add_job("train", _train, "input", "returned", "runs")
    add_job("evaluate", _evaluate, "runs", "run-id", "returned")
    add_job("compare-runs", _compare_runs, "runs")
    add_job("score", _score, "input", "model", "output")
    add_job("all", _all, "catalogue", "reviews", "returned", "output", "rules")
    return parser


def _rules(spark: SparkSession, arguments: argparse.Namespace) -> RuleSet:
    return (
        RuleSet.from_table(spark.read.parquet(arguments.rules))
        if arguments.rules
        else DEFAULT_RULES
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish headphone reviews in the canonical schema."""
    ingest(spark, arguments.catalogue, arguments.reviews, arguments.output)


def _audit_shards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a report of which downloaded shards have a readable footer."""
    audit_df = publish(
        audit_shards(read_shards(spark, arguments.reviews)), arguments.output
    )
    log.info("Files by whether they are readable: %s", count_by(audit_df, "readable"))


def _ingest_shards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest downloaded shards, quarantining any that are corrupt."""
    ingest_shards(spark, arguments.catalogue, arguments.reviews, arguments.output)


def _inspect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show a dataset's schema, size and first rows."""
    columns = inspect(spark, arguments.input).columns.collect()
    print("\n".join(str(column.asDict()) for column in columns))


def _upsert(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert new loads into the deduplicated store, initializing it from canonical reviews if needed."""
    init_store(spark, arguments.input, arguments.output)
    apply_loads(spark, arguments.updates, arguments.output)


def _preprocess(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Deduplicate and clean canonical reviews and add their features."""
    publish_processed(spark, arguments.input, arguments.output)


def _label(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Assign weak labels to processed reviews."""
    publish_labeled(
        spark,
        arguments.input,
        arguments.output,
        arguments.sample_size,
        _rules(spark, arguments),
    )


def _issue_sheet(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sample labeled reviews to create an annotation sheet."""
    design = SamplingDesign(
        independent_global_draw=not arguments.full, seed=arguments.seed
    )
    issue_sheet(
        spark,
        arguments.input,
        arguments.output,
        design,
        arguments.earlier,
        arguments.sheet_id,
    )


def _receive_sheets(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reject returned CSV files that cannot be fully parsed, and publish each file's status."""
    check_sheet_files(spark, arguments.returned, arguments.output).raise_for_refusals()


def _validate_sheets(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate returned sheets and evaluate the weak labels against them."""
    validation = validate_sheets(
        spark,
        arguments.returned,
        arguments.issued,
        arguments.output,
        arguments.expected_rows,
    )
    validation.raise_for_failures()


def _freeze_evaluation(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish one human label per review, quarantining reviews with conflicting labels."""
    freeze_evaluation(spark, arguments.returned, arguments.issued, arguments.output)


def _training_set(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish labeled reviews as a training set, excluding those on returned sheets."""
    publish_training_set(spark, arguments.input, arguments.returned, arguments.output)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh every stage from the review store to the training set with new loads and returned sheets."""
    inputs = (arguments.input, arguments.updates, arguments.returned)
    changes_df = refresh_training(
        spark, *inputs, arguments.output, _rules(spark, arguments)
    )
    log.info(
        "Reviews by change: %s",
        count_by(publish(changes_df, f"{arguments.output}/changes"), "change_type"),
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train, evaluate and record the baseline classifiers."""
    train_baseline(spark, arguments.input, arguments.returned, arguments.runs)


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Evaluate a recorded run's saved model on new sheets and add the results to that run."""
    evaluate_run(spark, arguments.runs, arguments.run_id, arguments.returned).orderBy(
        "sheet_id"
    ).show(truncate=False)


def _compare_runs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the top 20 recorded runs by macro F1 on the weak-label validation set."""
    runs_df = compare_runs(RunLog(spark, arguments.runs).read())
    runs_df.orderBy(runs_df.weak_val_macro_f1.desc()).show(20, truncate=False)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Predict labels for reviews that weak labeling left unresolved."""
    publish_predictions(spark, arguments.input, arguments.model, arguments.output)


def _all(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the pipeline from raw reviews to an evaluated model, resuming after the last completed stage."""
    inputs = (arguments.catalogue, arguments.reviews, arguments.returned)
    build_model(spark, *inputs, arguments.output, _rules(spark, arguments))
