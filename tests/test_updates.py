from datetime import UTC, date, datetime

import pytest

from reviewmill.operators.joins import MAX_BROADCAST_ROWS_KEY
from reviewmill.operators.preprocess import preprocess
from reviewmill.plans.preprocess import publish_processed
from reviewmill.plans.updates import (
    apply_loads,
    publish_month_partitions,
    get_review_store,
    init_processed,
    init_store,
    update_month_partitions,
    update_processed,
)
from reviewmill.queries.preparation_sql import UPSERTED_STORE
from reviewmill.queries.tables import table
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA, REVIEW_UPDATE_SCHEMA
from reviewmill.sources.buckets import MAX_BUCKET_ROWS_CONF_KEY
from reviewmill.sources.storage import Storage
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan
from tests.rows import MS_PER_DAY, NEW_YEAR_2024_MS, make_df, make_review


def load(day, review_id, **overrides):
    return make_review(
        review_id, loaded_at=datetime(2025, 1, day, tzinfo=UTC), **overrides
    )


def test_interrupted_upsert_exposes_only_committed_loads_and_resumes(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    init_store(
        spark,
        make_df(
            spark,
            [make_review("a", helpful_votes=5), make_review("b")],
            CANONICAL_REVIEW_SCHEMA,
        ),
        path,
    )
    update_rows = [
        load(1, "c"),
        load(2, "a", helpful_votes=1),
        load(3, "b", helpful_votes=9),
        load(3, "c", helpful_votes=2),
    ]
    updates_df = make_df(spark, update_rows, REVIEW_UPDATE_SCHEMA)
    columns = ["review_id", "helpful_votes", "change_type"]
    original_move = Storage.move

    def fail_on_third_load(storage, source, target):
        if "commit-000000004" in target:
            raise OSError("stopped")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Storage, "move", fail_on_third_load)
        apply_loads(spark, updates_df, path)
    store = get_review_store(spark, path)
    assert_same_rows(
        store.read().select(columns),
        [("a", 5, "unchanged"), ("b", 0, "unchanged"), ("c", 0, "inserted")],
    )

    for _ in range(2):
        upserted_df = apply_loads(spark, updates_df, path).select(columns)
        assert_same_rows(
            upserted_df,
            [("a", 5, "unchanged"), ("b", 9, "updated"), ("c", 2, "inserted")],
        )
        assert len(store.tags()) == 4


def test_upsert_handles_out_of_order_loads_across_multiple_passes(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("reviewmill.plans.updates._LOADS_PER_PASS", 2)
    updates_df = table(spark, odd_dir, "review_updates")
    init_store(spark, table(spark, odd_dir, "ingested_reviews"), str(tmp_path))
    apply_loads(
        spark,
        updates_df.filter(updates_df.loaded_at > datetime(2025, 1, 9, tzinfo=UTC)),
        str(tmp_path),
    )
    assert_matches_sql(
        apply_loads(spark, updates_df, str(tmp_path)), odd_dir, UPSERTED_STORE
    )


def test_bucketed_store_upserts_loads_too_large_to_broadcast(
    spark, odd_dir, tmp_path, configure
):
    configure(
        {
            MAX_BUCKET_ROWS_CONF_KEY: "20",
            MAX_BROADCAST_ROWS_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    init_store(spark, table(spark, odd_dir, "ingested_reviews"), str(tmp_path))
    upserted_df = apply_loads(
        spark, table(spark, odd_dir, "review_updates"), str(tmp_path)
    )
    assert "Bucketed: true" in get_final_plan(upserted_df)
    assert_matches_sql(upserted_df, odd_dir, UPSERTED_STORE)


def test_update_processed_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    store_df = table(spark, odd_dir, "ingested_reviews")
    updates_df = table(spark, odd_dir, "review_updates").limit(6)
    path = str(tmp_path / "processed")
    publish_processed(spark, store_df, path)
    rebuilt_rows = preprocess(store_df.union(updates_df.drop("loaded_at"))).collect()
    for _ in range(2):
        assert_same_rows(
            update_processed(spark, store_df, updates_df, path), rebuilt_rows
        )


def test_only_affected_month_partitions_are_rewritten(spark, tmp_path):
    january, february, march, april = (
        NEW_YEAR_2024_MS + days * MS_PER_DAY for days in (0, 31, 60, 91)
    )
    timestamps_by_id = {"stays": january, "moves": february, "blanked": april}
    store_df = make_df(
        spark,
        [
            make_review(review_id, timestamp=timestamp)
            for review_id, timestamp in timestamps_by_id.items()
        ],
        CANONICAL_REVIEW_SCHEMA,
    )
    update_rows = [
        make_review("moves", timestamp=march, helpful_votes=1),
        make_review("blanked", timestamp=april, helpful_votes=1, review_text=""),
        make_review("undated", timestamp=None),
    ]
    path = tmp_path / "months"
    publish_month_partitions(spark, store_df, str(path))
    january_files = set((path / "review_month=2024-01-01").iterdir())

    for _ in range(2):
        updated_df = update_month_partitions(
            spark,
            store_df,
            make_df(spark, update_rows, CANONICAL_REVIEW_SCHEMA),
            str(path),
        )
        assert_same_rows(
            updated_df.select("review_id", "review_month", "rewritten"),
            [
                ("stays", date(2024, 1, 1), False),
                ("moves", date(2024, 3, 1), True),
                ("undated", None, True),
            ],
        )
    assert len(list(path.glob("review_month=*"))) == 3
    assert set((path / "review_month=2024-01-01").iterdir()) == january_files


def test_single_review_update_rewrites_only_one_bucket(spark, tmp_path):
    store_df = make_df(
        spark,
        [make_review(f"r{n}", product_id=f"p{n % 20}", timestamp=n) for n in range(60)],
        CANONICAL_REVIEW_SCHEMA,
    )
    update_df = make_df(
        spark,
        [make_review("late", product_id="p3", timestamp=0)],
        CANONICAL_REVIEW_SCHEMA,
    )
    path = tmp_path / "processed"
    init_processed(spark, store_df, str(path), buckets=4)
    files_before = set(path.rglob("*.parquet"))
    assert_same_rows(
        update_processed(spark, store_df, update_df, str(path)),
        preprocess(store_df.union(update_df)),
    )
    assert (
        len(files_before) == 4 and len(files_before & set(path.rglob("*.parquet"))) == 3
    )
