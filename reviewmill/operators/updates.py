"""Compute incremental changes to the review store from new, updated and late-arriving reviews."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewmill.functions.measures import total
from reviewmill.functions.times import DAY_MILLIS
from reviewmill.operators.dedupe import (
    PRECEDENCE,
    deduplicate,
    keep_best_per_key,
    with_precedence,
)
from reviewmill.operators.history import HISTORY_COLUMNS, add_product_history
from reviewmill.operators.joins import (
    estimate_broadcast_size,
    distinct_join_keys,
    prepare_lookup,
)
from reviewmill.operators.preprocess import PROCESSED_COLUMNS, clean_reviews
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


def find_candidate_versions(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all existing and incoming versions of the reviews in ``updates``.

    Existing versions come from the canonical store because derived tables omit versions without text, which may
    still take precedence.
    """
    existing = _select_affected_rows(store, updates)
    return existing.select(*CANONICAL_REVIEW_SCHEMA.names).unionByName(
        updates.select(*CANONICAL_REVIEW_SCHEMA.names)
    )


def compute_changes_per_load(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows that each load upserts into a deduplicated store when loads are applied chronologically.

    All loads are processed in one pass: a load's best version of a review is a change if it takes precedence over
    the stored version and those of all earlier loads. The store's change_type, which is relative to its first
    version, is carried forward. ``existing`` only needs to contain the reviews that appear in ``updates``.
    """
    incoming = keep_best_per_key(
        with_precedence(updates, CANONICAL_REVIEW_SCHEMA.names),
        ["review_id", "loaded_at"],
    )
    versions = with_precedence(
        existing.unionByName(incoming, allowMissingColumns=True),
        CANONICAL_REVIEW_SCHEMA.names,
    )
    prior_window = _load_order_window().rowsBetween(Window.unboundedPreceding, -1)
    takes_precedence = F.coalesce(
        F.col(PRECEDENCE) < F.min(PRECEDENCE).over(prior_window), F.lit(True)
    )
    change_type = F.when(
        F.first("change_type").over(prior_window) != INSERTED, UPDATED
    ).otherwise(INSERTED)
    return (
        versions.withColumns({"_wins": takes_precedence, "change_type": change_type})
        .filter(F.isnotnull("loaded_at") & F.col("_wins"))
        .select(*CANONICAL_REVIEW_SCHEMA.names, "change_type", "loaded_at")
    )


def refresh_processed(processed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the updated processed table, recomputing only the candidates' text and their products' history."""
    product_ids = distinct_join_keys(candidates, "product_id")
    affected_rows = processed.join(product_ids, "product_id", "left_semi")
    unchanged_reviews = affected_rows.join(
        distinct_join_keys(candidates, "review_id"), "review_id", "left_anti"
    ).drop(*HISTORY_COLUMNS)
    upserts = clean_reviews(deduplicate(candidates))
    size_reference = affected_rows.unionByName(candidates, allowMissingColumns=True)
    recomputed = add_product_history(
        unchanged_reviews.unionByName(upserts), sized_like=size_reference
    )
    return (
        processed.join(product_ids, "product_id", "left_anti")
        .unionByName(recomputed)
        .select(*PROCESSED_COLUMNS)
    )


def summarize_loads(
    store: DataFrame, updates: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Count each load's rows, reviews (total, existing and new), late-arriving rows and rows without a timestamp."""
    cutoff_micros = F.unix_micros("loaded_at") - late_after_days * DAY_MILLIS * 1000
    is_late = F.col("timestamp").cast("decimal(19,0)") * 1000 < cutoff_micros
    review_counts = updates.groupBy("review_id", "loaded_at").agg(
        F.count("*").alias("rows"),
        F.count_if(is_late).alias("late"),
        F.count_if(F.isnull("timestamp")).alias("undated"),
    )
    existing_ids = _select_affected_rows(store.select("review_id").distinct(), updates)
    is_new = F.col("is_new")
    return (
        review_counts.unionByName(existing_ids, allowMissingColumns=True)
        .withColumn("is_new", F.row_number().over(_load_order_window()) == 1)
        .filter(F.isnotnull("loaded_at"))
        .groupBy("loaded_at")
        .agg(
            total("rows").alias("delivered_rows"),
            F.count("*").alias("reviews"),
            F.count_if(~is_new).alias("known_reviews"),
            F.count_if(is_new).alias("new_reviews"),
            total("late", is_new).alias("late_rows"),
            total("undated").alias("undated_rows"),
        )
    )


def flag_new_reviews(
    reviews: DataFrame, store: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add an ``is_new`` flag for reviews that are in ``updates`` but not in ``store``."""
    incoming_ids = updates.select("review_id").distinct()
    existing_ids = _select_affected_rows(store.select("review_id").distinct(), updates)
    new_ids = incoming_ids.join(existing_ids, "review_id", "left_anti").withColumn(
        "is_new", F.lit(True)
    )
    flags = prepare_lookup(
        new_ids, at_most=estimate_broadcast_size(updates.select("review_id"))
    )
    return reviews.join(flags, "review_id", "left").fillna({"is_new": False})


def _select_affected_rows(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the stored rows whose review_id appears in ``updates``."""
    return store.join(
        distinct_join_keys(updates, "review_id"), "review_id", "left_semi"
    )


def _load_order_window() -> WindowSpec:
    """Return a per-review window, one row per load, in load order. Stored rows have a null loaded_at and sort first."""
    return Window.partitionBy("review_id").orderBy(F.asc_nulls_first("loaded_at"))
