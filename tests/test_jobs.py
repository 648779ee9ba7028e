import csv
import json
from datetime import UTC, datetime

import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.cli import main
from reviewmill.errors import DataError, LeakageError
from reviewmill.plans import end_to_end
from reviewmill.plans.training_set import publish_training_set, verify_training_rows
from reviewmill.plans.updates import get_review_store
from reviewmill.queries.tables import load_current_rules, table_path
from reviewmill.queries.training_data_sql import TRAINING_SET_FROM_RAW
from reviewmill.rules import RuleSet
from reviewmill.schemas import (
    CANONICAL_REVIEW_SCHEMA,
    PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REVIEW_UPDATE_SCHEMA,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    SAMPLE_TEXT_BY_LABEL,
    make_df,
    make_product,
    make_raw_review,
    make_review,
    write_file,
)

LABELED_REVIEW_SCHEMA = (
    "rating double, review_id string, weak_label string, weak_label_status string"
)


def ids(spark, *values):
    return create_local_dataframe(
        spark, [[value] for value in values], "review_id string"
    )


def test_training_set_row_counts_reconcile(spark, tmp_path):
    rows = [(1.0, review_id, "SHIPPING", "LABELED") for review_id in "abc"] + [
        (1.0, "d", None, "ABSTAIN")
    ]
    evaluation_df = ids(spark, "a", "a", "B", "d", None, None)
    result = publish_training_set(
        spark,
        create_local_dataframe(spark, rows, LABELED_REVIEW_SCHEMA),
        evaluation_df,
        f"{tmp_path}/out",
    )
    assert_same_rows(result.reviews, rows[1:3])
    assert (result.total_reviews, result.candidates, result.removed, result.rows) == (
        4,
        3,
        1,
        2,
    )
    assert result.class_rows == {"SHIPPING": 2}
    assert_same_rows(result.repeated_evaluation_ids, [("a", 2)])


def test_labeled_row_with_null_label_fails_before_write(spark, tmp_path):
    labeled_df = create_local_dataframe(
        spark, [(1.0, "a", None, "LABELED")], LABELED_REVIEW_SCHEMA
    )
    with pytest.raises(DataError, match="without an accepted weak label"):
        publish_training_set(spark, labeled_df, ids(spark), f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("row", "error"),
    [
        ((1.0, "seen", "SHIPPING", "LABELED"), LeakageError),
        ((1.0, "a", "SHIPPING", "CONFLICT"), DataError),
    ],
)
def test_verification_rejects_leakage_and_label_conflicts(spark, row, error):
    with pytest.raises(error):
        verify_training_rows(
            create_local_dataframe(spark, [row], LABELED_REVIEW_SCHEMA),
            ids(spark, "seen"),
        )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    catalogue_path = table_path(odd_dir, "product_meta")
    reviews_path = table_path(odd_dir, "raw_reviews")
    evaluation_path = table_path(odd_dir, "human_labels")
    rules = load_current_rules(spark, odd_dir)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish_labeled", interrupt)
        end_to_end.build_training_set(
            spark, catalogue_path, reviews_path, evaluation_path, str(tmp_path), rules
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "canonical",
        "processed",
    ]

    monkeypatch.setattr(end_to_end, "ingest", interrupt)
    monkeypatch.setattr(end_to_end, "publish_processed", interrupt)
    training_df = end_to_end.build_training_set(
        spark, catalogue_path, reviews_path, evaluation_path, str(tmp_path), rules
    )
    expected_sql = f"SELECT review_id, weak_label FROM ({TRAINING_SET_FROM_RAW})"
    assert_matches_sql(
        training_df.select("review_id", "weak_label"), odd_dir, expected_sql
    )

    new_evaluation_df = ids(spark, *(row.review_id for row in training_df.collect()))
    training_df = end_to_end.build_training_set(
        spark, catalogue_path, reviews_path, new_evaluation_df, str(tmp_path), rules
    )
    assert (
        training_df.join(new_evaluation_df, "review_id").isEmpty()
        and not new_evaluation_df.isEmpty()
    )
    assert end_to_end.build_training_set(
        spark, catalogue_path, reviews_path, evaluation_path, str(tmp_path), RuleSet([])
    ).isEmpty()
    with pytest.raises(InterruptedError):
        end_to_end.build_training_set(
            spark, catalogue_path, catalogue_path, evaluation_path, str(tmp_path), rules
        )


def test_refresh_rebuilds_only_when_inputs_change(spark, tmp_path):
    store_df = make_df(
        spark, [make_review("a"), make_review("b")], CANONICAL_REVIEW_SCHEMA
    )
    new_reviews = [
        make_review(review_id, loaded_at=datetime(2025, 1, 1, tzinfo=UTC))
        for review_id in "cd"
    ]

    def refresh_and_get_changes(update_rows):
        updates_df = make_df(spark, update_rows, REVIEW_UPDATE_SCHEMA)
        rows = end_to_end.refresh_training(
            spark, store_df, updates_df, ids(spark, "b"), str(tmp_path)
        ).collect()
        return {row.review_id: row.change_type for row in rows}

    assert refresh_and_get_changes(new_reviews[:1]) == {"a": "added", "c": "added"}
    assert (
        refresh_and_get_changes(new_reviews[:1]) == {"a": "kept", "c": "kept"}
        and not (tmp_path / "training.retired").exists()
    )
    assert refresh_and_get_changes(new_reviews) == {
        "a": "kept",
        "c": "kept",
        "d": "added",
    }
    with pytest.raises(DataError, match="other reviews"):
        end_to_end.refresh_training(spark, store_df.limit(1), None, None, str(tmp_path))


def annotate(sheet_path):
    """Simulate a human annotator by filling in the CSV sheet's labels in place."""
    label_by_text = {text: label for label, text in SAMPLE_TEXT_BY_LABEL.items()}
    with open(sheet_path, newline="") as file:
        rows = list(csv.DictReader(file))
    with open(sheet_path, "w", newline="") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        for row in rows:
            writer.writerow(
                row
                | {
                    "human_label": label_by_text.get(
                        row["cleaned_review_text"].partition(",")[0], "OTHER"
                    )
                }
            )


@pytest.fixture
def run(tmp_path):
    """Provide a helper that runs a CLI job with paths relative to `tmp_path` and returns its exit code."""

    def run(job, *flags, **paths):
        return main(
            [
                job,
                *flags,
                *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
            ]
        )

    return run


def test_cli_audits_ingests_upserts_and_preprocesses(spark, tmp_path, run):
    write_file(tmp_path / "catalogue", [make_product()], PRODUCT_SCHEMA)
    write_file(
        tmp_path / "downloads/whole.parquet",
        [make_raw_review(), make_raw_review()],
        RAW_REVIEW_SCHEMA,
    )
    (tmp_path / "downloads/empty.parquet").touch()
    write_file(
        tmp_path / "updates",
        [make_review("new", loaded_at=datetime(2025, 1, 1, tzinfo=UTC))],
        REVIEW_UPDATE_SCHEMA,
    )

    assert run("audit-shards", reviews="downloads", output="audit") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit").select("readable"), [(True,), (False,)]
    )
    assert (
        run(
            "ingest-shards",
            catalogue="catalogue",
            reviews="downloads",
            output="canonical",
        )
        == 0
    )
    assert run("upsert", input="canonical", updates="updates", output="store") == 0
    store_df = get_review_store(spark, f"{tmp_path}/store").read()
    assert_same_rows(store_df.select("change_type"), [("unchanged",), ("inserted",)])
    assert run("preprocess", input="store", output="processed") == 0
    assert spark.read.parquet(f"{tmp_path}/processed").count() == 2


def test_unclosed_csv_quote_fails_jobs_before_publishing(spark, tmp_path, run):
    # Synthetic CSV, deliberately malformed with an unclosed quote.
    lines = [
        "review_id,cleaned_review_text,human_label,notes",
        'a,x,OTHER,"unsure',
        "b,x,OTHER,",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    rows = [(1.0, "b", "SHIPPING", "LABELED", "x")]
    create_local_dataframe(
        spark, rows, f"{LABELED_REVIEW_SCHEMA}, cleaned_review_text string"
    ).write.parquet(f"{tmp_path}/labeled")
    assert run("receive-sheets", returned="sheet.csv", output="receipt") == 1
    assert run("training-set", input="labeled", returned="sheet.csv", output="out") == 1
    assert run("train", input="labeled", returned="sheet.csv", runs="out") == 1
    assert run("issue-sheet", input="labeled", earlier="sheet.csv", output="out") == 1
    assert not list(tmp_path.glob("out*"))
