from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.labels import MODEL_LABELS
from reviewmill.model.tfidf import BROADCAST_WEIGHTS_SETTING
from reviewmill.operators.metrics import Evaluation
from reviewmill.queries import training_data, training_data_sql
from reviewmill.queries.tables_sql import labeled
from tests.compare import assert_matches_sql, connect_duckdb

TRAINING_EXAMPLE_SCHEMA = "cleaned_review_text string, weak_label string"
UNSEEN_TEXTS = [
    None,
    "",
    "?!",
    "wholly unknown words",
    "HINGE BROKE, hinge broke, and unknown",
    "too tight " * 5000,
]


@pytest.fixture(scope="module")
def training_rows(odd_dir):
    return pq.read_table(f"{odd_dir}/training_reviews.parquet").to_pylist()


@pytest.fixture(scope="module")
def unseen_annotations(odd_dir):
    columns = "cleaned_review_text, human_label, weak_label, weak_label_status"
    unseen_sql = f"SELECT {columns} FROM {labeled('human_labels')} ANTI JOIN training_reviews USING (review_id)"
    return [
        row
        for row in connect_duckdb(odd_dir).sql(unseen_sql).fetchall()
        if row[1] in MODEL_LABELS
    ]


def assert_prediction(row, expected):
    assert row.probability == pytest.approx(expected[row.predicted_label], abs=0.005)
    assert row.probability == pytest.approx(max(expected.values()), abs=0.005)


def test_tfidf_vectors_match_sql_without_vocabulary_broadcast(
    spark, odd_dir, configure
):
    configure(
        {BROADCAST_WEIGHTS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    vectors_df = training_data.tfidf_transform_new_reviews(spark, odd_dir)
    assert_matches_sql(vectors_df, odd_dir, training_data_sql.STORE_VECTORS)


def test_metrics_include_labels_absent_from_data(spark):
    pairs = [("SHIPPING", "SHIPPING")] * 2 + [
        ("SHIPPING", "NO_COMPLAINT"),
        ("NO_COMPLAINT", "NO_COMPLAINT"),
    ]
    result = Evaluation.of(
        create_local_dataframe(spark, pairs, "truth string, guess string"),
        "truth",
        "guess",
    )
    assert (result.rows, result.accuracy) == (4, 0.75)
    assert result.macro_f1 == pytest.approx((0.8 + 2 / 3) / 6)
    assert result.report()["SHIPPING"] == {
        "precision": 1,
        "recall": 2 / 3,
        "f1-score": 0.8,
        "support": 3,
    }
    assert result.confusion()["matrix"][3] == [1, 0, 0, 2, 0, 0]
    assert all(
        label in result.report_text()
        for label in (*MODEL_LABELS, "macro avg", "accuracy")
    )


def get_correct_count_bounds(model, examples):
    """Return the range of correct prediction counts on (text, label) pairs, given a 0.005 probability tolerance."""
    margins = []
    for text, label in examples:
        probabilities = model.probabilities(text)
        margins.append(probabilities.pop(label, -1) - max(probabilities.values()))
    return range(
        sum(margin > 0.01 for margin in margins),
        sum(margin > -0.01 for margin in margins) + 1,
    )
