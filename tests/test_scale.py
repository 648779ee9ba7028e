"""Check query plan properties that only matter at scale, using small datasets heavily skewed to one key."""

import re

import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import collect_bounded
from reviewmill.errors import DataError
from reviewmill.model.tfidf import (
    BROADCAST_WEIGHTS_SETTING,
    fit_vocabulary,
    compute_tfidf,
)
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.history import add_product_history
from reviewmill.operators.ingest import filter_reviews_by_family
from reviewmill.operators.joins import MAX_BROADCAST_ROWS_KEY, distinct_join_keys
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews
from reviewmill.operators.ranking import top_n_per_group
from reviewmill.queries import ingestion, insights, weak_labels
from reviewmill.queries.tables import table
from reviewmill.schemas import PRODUCT_SCHEMA
from tests.compare import assert_same_rows, get_final_plan
from tests.rows import HEADPHONE_PRODUCT_ID, NEW_YEAR_2024_MS, make_df, make_product

NUM_ROWS = 80_000


@pytest.fixture
def numbers(spark):
    return spark.range(0, NUM_ROWS, numPartitions=32)


@pytest.mark.parametrize(
    "timestamp",
    [
        f"{NEW_YEAR_2024_MS} + id * 2000000",
        f"{NEW_YEAR_2024_MS} + id % 1000",
        f"{NEW_YEAR_2024_MS}",
        "NULL",
    ],
    ids=["over years", "within a second", "at one instant", "undated"],
)
def test_skewed_product_history_is_distributed_across_partitions(
    numbers, configure, timestamp
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reviews_df = numbers.selectExpr(
        "'hot' AS product_id", f"CAST({timestamp} AS LONG) AS timestamp", "5D AS rating"
    )
    history_df = add_product_history(reviews_df, slice_rows=2000)
    partition_stats = (
        history_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("product_prior_review_count"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < NUM_ROWS / 3


def test_product_join_falls_back_to_skew_join_above_broadcast_limit(
    spark, numbers, configure
):
    raw_df = numbers.select(
        F.lit(HEADPHONE_PRODUCT_ID).alias("parent_asin"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
    )
    raw_df = raw_df.withColumn(
        "parent_asin", F.when(F.col("text") < "a", F.col("parent_asin"))
    )
    products_df = make_df(spark, [make_product()], PRODUCT_SCHEMA)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in get_final_plan(
        filter_reviews_by_family(raw_df, products_df)
    )
    configure(
        {
            MAX_BROADCAST_ROWS_KEY: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        filter_reviews_by_family(raw_df, products_df)
    )


@pytest.mark.parametrize("length", [64, 6400])
def test_long_join_keys_are_not_broadcast_despite_low_row_count(
    spark, configure, length
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_ROWS_KEY: "10"}
    )
    ids_df = spark.range(10).select(
        F.lpad(F.col("id").cast("string"), length, "x").alias("review_id")
    )
    assert (
        "BroadcastHashJoin"
        in get_final_plan(
            ids_df.join(distinct_join_keys(ids_df, "review_id"), "review_id")
        )
    ) == (length == 64)


@pytest.mark.parametrize("length", [64, 6400])
def test_long_terms_are_not_broadcast_despite_small_vocabulary(
    spark, configure, length
):
    configure({BROADCAST_WEIGHTS_SETTING: "10"})
    texts_df = spark.range(10).selectExpr(
        "id AS review_id", f"lpad(id, {length}, 'x') AS cleaned_review_text"
    )
    weights_df = compute_tfidf(texts_df, fit_vocabulary(texts_df)).select(
        "review_id", "weight"
    )
    assert ("ArrowEvalPython" in get_final_plan(weights_df)) == (length == 64)
    assert_same_rows(weights_df, [(review_id, 1.0) for review_id in range(10)])


def test_deduplicate_partially_aggregates_before_single_shuffle(spark, sf_dir):
    post_shuffle, pre_shuffle = get_final_plan(
        deduplicate(table(spark, sf_dir, "ingested_reviews"))
    ).split("Exchange hashpartitioning")
    assert "partial_min_by" in pre_shuffle and "min_by" in post_shuffle


def test_label_filter_does_not_recompute_text_normalization(spark, sf_dir):
    labeled_df = add_weak_labels(
        clean_reviews(table(spark, sf_dir, "ingested_reviews"))
    )
    plan = get_final_plan(
        labeled_df.filter("weak_label = 'SHIPPING'").select("review_id")
    )
    assert plan.count("lower(") == 1


@pytest.mark.parametrize(
    "query", [weak_labels.label_inspection_sample, insights.most_helpful_complaints]
)
def test_reused_labeled_reviews_are_computed_once(spark, sf_dir, query):
    assert get_final_plan(query(spark, sf_dir)).count("FileScan") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sf_dir):
    plan = get_final_plan(ingestion.approx_reviewers_per_product(spark, sf_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<parent_asin:string,user_id:string>"
    ]
    assert "PushedFilters: [IsNotNull(parent_asin)]" in plan


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_per_group_applies_partial_limit_before_final_shuffle(numbers, size):
    top_df = top_n_per_group(
        numbers.withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        "id",
        size,
        "position",
    )
    assert_same_rows(
        top_df.select("id"), [(NUM_ROWS - 1 - offset,) for offset in range(2 * size)]
    )
    assert re.search(
        "WindowGroupLimit.*Partial" if size == 3 else "xxhash64", get_final_plan(top_df)
    )


def test_collect_bounded_raises_instead_of_truncating(numbers):
    with pytest.raises(DataError, match="at most 10,000 numbers"):
        collect_bounded(numbers, "numbers")
