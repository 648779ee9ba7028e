"""Stateful streaming jobs that incrementally maintain aggregate tables.

Reviews can arrive years late and must still be counted, so no watermarks are used. Results are independent of
micro-batch boundaries, row order and restarts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewmill.functions.outcomes import has_status, outcome
from reviewmill.labels import LABELED
from reviewmill.operators.dedupe import keep_best_per_key, with_precedence
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.schemas import (
    ANNOTATION_SHEET_SCHEMA,
    CANONICAL_REVIEW_SCHEMA,
    METADATA_SHEET_SCHEMA,
    RAW_REVIEW_SCHEMA,
    struct,
)
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    upsert_stream,
)


def get_best_reviews_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_best_reviews``."""
    return KeyedTable(
        spark, path, struct(CANONICAL_REVIEW_SCHEMA, copies_seen="long"), ["review_id"]
    )


def track_best_reviews(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate incoming canonical reviews, keeping each review's highest-precedence version and occurrence count.

    Both are held in the state store, so a batch only touches its own reviews and never reads the table.
    """
    versions_df = with_precedence(
        read_parquet_stream(spark, reviews_path, CANONICAL_REVIEW_SCHEMA, trigger).drop(
            "batch_id"
        )
    )
    deduped_df = keep_best_per_key(versions_df, copies_seen=F.count("*"))
    return upsert_stream(
        deduped_df,
        "update",
        lambda df: df,
        get_best_reviews_table(spark, output_path),
        trigger,
    )


def get_product_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_product_ratings``."""
    schema = struct(
        product_id="string",
        review_count="long",
        rated_count="long",
        average_rating="double",
        first_timestamp="long",
        last_timestamp="long",
    )
    return KeyedTable(spark, path, schema, ["product_id"])


def track_product_ratings(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each product's running raw review count and mean rating, which form the history for its next review."""
    ratings_df = (
        read_parquet_stream(spark, reviews_path, RAW_REVIEW_SCHEMA, trigger)
        .filter(F.isnotnull("parent_asin"))
        .groupBy(F.col("parent_asin").alias("product_id"))
        .agg(
            F.count("*").alias("review_count"),
            F.count("rating").alias("rated_count"),
            F.avg("rating").alias("average_rating"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return upsert_stream(
        ratings_df,
        "update",
        lambda df: df,
        get_product_ratings_table(spark, output_path),
        trigger,
    )


def get_daily_labels_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_daily_labels``."""
    schema = struct(review_date="date", outcome="string", reviews="long")
    return KeyedTable(spark, path, schema, ["review_date", "outcome"])


def track_daily_labels(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    rules: RuleSet = DEFAULT_RULES,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain an exact count of distinct canonical reviews per review date and labeling outcome."""
    table = get_daily_labels_table(spark, output_path)
    dated_df = clean_reviews(
        read_parquet_stream(spark, reviews_path, CANONICAL_REVIEW_SCHEMA, trigger)
    ).filter(F.isnotnull("review_date"))
    # Unlike dropDuplicates, an aggregation combines duplicate reviews map-side, before the shuffle.
    deduped_df = (
        add_weak_labels(dated_df, rules)
        .groupBy("review_id", "review_date", outcome().alias("outcome"))
        .agg((F.min("batch_id") == F.max("batch_id")).alias("is_new"))
    )

    def compute_review_counts(batch_df: DataFrame) -> DataFrame:
        deltas_df = (
            batch_df.filter("is_new")
            .groupBy("review_date", "outcome")
            .agg(F.count("*").alias("reviews"))
        )
        return _add_stored_counts(deltas_df, table, "reviews")

    return upsert_stream(
        deduped_df.drop("review_id"), "update", compute_review_counts, table, trigger
    )


def get_sheet_agreement_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_sheet_agreement``."""
    schema = struct(
        weak_label="string", total="long", correct="long", precision="double"
    )
    return KeyedTable(spark, path, schema, ["weak_label"])


def track_sheet_agreement(
    spark: SparkSession,
    returned_path: str,
    issued_path: str,
    output_path: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each weak label's precision as issued and returned sheet rows arrive in any order.

    A pair is a distinct combination of weak and human label with the same key. The state holds one row per annotation
    with the deduplicated labels from each side, so redelivered rows have no effect. Unlike a stream-stream join, this
    counts pairs without materializing them.
    """
    table = get_sheet_agreement_table(spark, output_path)
    key_cols = ["sheet_id", "annotation_id", "review_id"]
    human_labels_df, metadata_df = (
        read_parquet_stream(
            spark, path, struct(schema, sheet_id="long"), trigger
        ).dropna(subset=key_cols)
        for path, schema in (
            (returned_path, ANNOTATION_SHEET_SCHEMA),
            (issued_path, METADATA_SHEET_SCHEMA),
        )
    )
    weak_labels_df = metadata_df.filter(has_status(LABELED) & F.isnotnull("weak_label"))
    labels_df = human_labels_df.select(
        *key_cols, "batch_id", "human_label"
    ).unionByName(
        weak_labels_df.select(*key_cols, "batch_id", "weak_label"),
        allowMissingColumns=True,
    )
    annotations_df = (
        labels_df.mapInArrow(_deduplicate_in_task, labels_df.schema)
        .dropDuplicates([*key_cols, "human_label", "weak_label"])
        .groupBy(*key_cols)
        .agg(
            F.collect_set(F.struct("batch_id", "weak_label", "human_label")).alias(
                "seen"
            )
        )
    )

    def compute_precision(batch_df: DataFrame) -> DataFrame:
        counts_df = _add_stored_counts(
            _compute_pair_count_deltas(batch_df), table, "total", "correct"
        )
        return counts_df.withColumn("precision", F.col("correct") / F.col("total"))

    return upsert_stream(
        annotations_df.select("seen"), "update", compute_precision, table, trigger
    )


def _compute_pair_count_deltas(annotations_df: DataFrame) -> DataFrame:
    """Return this batch's change in total and correct pair counts for each weak label."""

    def count_pairs(labels: Column, correct_only: bool) -> Column:
        human_labels = F.array_distinct(
            F.filter(labels, lambda entry: entry.weak_label.isNull()).human_label
        )
        paired_labels = (
            F.array_intersect(human_labels, F.array("weak_label"))
            if correct_only
            else human_labels
        )
        return F.when(
            F.array_contains(labels.weak_label, F.col("weak_label")),
            F.size(paired_labels),
        ).otherwise(0)

    def sum_deltas(correct_only: bool) -> Column:
        return F.sum(
            count_pairs(F.col("seen"), correct_only)
            - count_pairs(F.col("before"), correct_only)
        )

    return (
        annotations_df.withColumn(
            "before",
            F.filter("seen", lambda entry: entry.batch_id != F.col("batch_id")),
        )
        .withColumn(
            "weak_label",
            F.explode(F.array_distinct(F.array_compact("seen.weak_label"))),
        )
        .groupBy("weak_label")
        .agg(
            sum_deltas(correct_only=False).alias("total"),
            sum_deltas(correct_only=True).alias("correct"),
        )
        .filter(F.col("total") > 0)
    )


def _deduplicate_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which streaming dropDuplicates doesn't do."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _add_stored_counts(
    deltas_df: DataFrame, table: KeyedTable, *count_cols: str
) -> DataFrame:
    """Return the sum of the delta and the table's stored counts for each key in ``deltas_df``."""
    stored_df = table.read().select(
        *table.keys, *[F.col(name).alias(f"_stored_{name}") for name in count_cols]
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"_stored_{name}")).alias(name)
        for name in count_cols
    ]
    return deltas_df.join(stored_df, table.keys, "left").select(*table.keys, *totals)
