"""Check that ID sets are broadcast only when doing so avoids shuffling full review rows."""

from reviewmill.bounded import create_local_dataframe
from reviewmill.plans.end_to_end import refresh_training
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA
from reviewmill.sources.buckets import MAX_BUCKET_ROWS_CONF_KEY
from reviewmill.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, get_final_plan
from tests.rows import make_df, make_review


def test_refresh_training_does_not_broadcast_review_ids(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store_df = make_df(
        spark, [make_review("a"), make_review("b")], CANONICAL_REVIEW_SCHEMA
    )
    sheets_df = create_local_dataframe(
        spark, [["b"], ["b"], [None]], "review_id string"
    )
    refresh_training(spark, store_df, None, None, str(tmp_path))
    plans = []
    original_collect = type(store_df).collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(store_df), "collect", record_plan_and_collect)
    changes_df = refresh_training(spark, store_df, None, sheets_df, str(tmp_path))
    assert_same_rows(
        changes_df.select("review_id", "change_type"),
        [("a", "kept"), ("b", "held_out")],
    )
    assert plans and not [
        plan for plan in plans if "BroadcastHashJoin [review_id" in plan
    ]


def test_bucketed_table_read_does_not_broadcast_changed_keys(
    spark, configure, tmp_path
):
    configure({MAX_BUCKET_ROWS_CONF_KEY: "1"})
    table = KeyedTable(spark, str(tmp_path), CANONICAL_REVIEW_SCHEMA, ["review_id"])
    table.commit(
        "first",
        make_df(spark, [make_review("a"), make_review("b")], CANONICAL_REVIEW_SCHEMA),
        at_most=2,
    )
    table.commit(
        "second",
        make_df(
            spark,
            [make_review("b", rating=1.0), make_review("c")],
            CANONICAL_REVIEW_SCHEMA,
        ),
    )
    current_df = table.read().select("review_id", "rating")
    assert_same_rows(current_df, [("a", 5.0), ("b", 1.0), ("c", 5.0)])
    assert "Broadcast" not in get_final_plan(current_df)
