import json
from pathlib import Path

import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.plans.evaluation import freeze_evaluation
from reviewmill.plans.scoring import publish_model
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA
from tests.rows import SAMPLE_TEXT_BY_LABEL, make_df, make_sheet_row, with_sheet_id

RETURNED = with_sheet_id(ANNOTATION_SHEET_SCHEMA)
ISSUED = with_sheet_id(METADATA_SHEET_SCHEMA)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    examples_df = create_local_dataframe(
        spark,
        SAMPLE_TEXT_BY_LABEL.items(),
        "weak_label string, cleaned_review_text string",
    )
    publish_model(spark, examples_df, path)
    return path


def test_majority_vote_resolves_label_and_tie_is_disputed(spark, tmp_path):
    votes = {1: ["OTHER", "SHIPPING", "OTHER"], 2: ["SHIPPING", "OTHER", "shipping"]}
    rows = [
        make_sheet_row(n, sheet_id=sheet_id, human_label=label)
        for n in votes
        for sheet_id, label in enumerate(votes[n])
    ]
    returned_rows = [
        row | {"cleaned_review_text": "retyped"} for row in [*rows, make_sheet_row(9)]
    ]
    result = freeze_evaluation(
        spark,
        make_df(spark, returned_rows, RETURNED),
        make_df(spark, rows, ISSUED),
        f"{tmp_path}/out",
    )
    (resolved,), (disputed,) = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet").collect()
        for name in ("evaluation", "disputed")
    )
    assert resolved[:8] == ("r1", "The box was crushed", 2.0, "OTHER", False, 3, 2, 0)
    assert (
        disputed.votes_by_label == {"SHIPPING": 1, "OTHER": 1}
        and result.rows_without_vote == 2
    )
