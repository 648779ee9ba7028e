"""Queries over the append-only training run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.operators.joins import join_null_safe
from reviewmill.operators.ranking import rank_descending

_FIELD_KEY = ("run_id", "kind", "field_name")
_COMPARED_METRICS = (
    "weak_val_accuracy",
    "weak_val_macro_f1",
    "human_accuracy",
    "human_macro_f1",
)
_PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"


def get_latest_values(records: DataFrame) -> DataFrame:
    """Return the latest value and the number of logged versions for each field of each run."""
    versions = records.select(*_FIELD_KEY, "logged_at", "field_value").distinct()
    fields = versions.groupBy(*_FIELD_KEY).agg(
        F.max(_version_sort_key()).alias("latest"), F.count("*").alias("versions")
    )
    run_names = records.groupBy("run_id").agg(F.max("run_name").alias("run_name"))
    return join_null_safe(fields, run_names, ["run_id"], "left").select(
        "run_id",
        "run_name",
        "kind",
        "field_name",
        "latest.field_value",
        "latest.logged_at",
        "versions",
    )


def compare_runs(records: DataFrame) -> DataFrame:
    """Return one row per run with its latest metrics, ranked by validation macro-F1 within each class_weight."""

    def latest_value(kind: str, name: str) -> Column:
        is_field = (F.col("kind") == kind) & (F.col("field_name") == name)
        return F.max(F.when(is_field, _version_sort_key()))["field_value"].alias(name)

    runs = (
        records.groupBy("run_id")
        .agg(
            latest_value("param", "class_weight"),
            *[latest_value("metric", name) for name in _COMPARED_METRICS]
        )
        .withColumns({name: _as_number(F.col(name)) for name in _COMPARED_METRICS})
    )
    return rank_descending(runs, "class_weight", "weak_val_macro_f1", "f1_rank")


def _version_sort_key() -> Column:
    """Return a sort key that orders a field's records by timestamp, breaking ties by value."""
    return F.struct("logged_at", "field_value")


def _as_number(value: Column) -> Column:
    return F.when(value.rlike(_PLAIN_NUMBER), value.try_cast("double"))
