"""Point-in-time product features, computed from the reviews that precede each review.

A window partitioned by product would send all reviews of a popular product to one task. To handle this skew, such
products are split into time slices, and slices that are still skewed are split further, down to single timestamps.
Each slice computes its own running totals and adds the totals of the preceding slices. The reviews are shuffled
once, and products without skew use a plain per-product window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewmill.operators.joins import join_null_safe, prepare_lookup

HISTORY_COLUMNS = ("product_prior_review_count", "product_prior_average_rating")

_MIN_LONG = -(2**63)
_MIN_SLICE_ROWS = 50_000
_SAMPLED_ROWS_PER_SLICE = 200

# Each level splits a slice into 256 by keeping eight more leading bits of the timestamp. Level 0 is the whole product.
_BITS_PER_LEVEL = 8
_LEVELS = range(64 // _BITS_PER_LEVEL + 1)


def add_product_history(
    reviews: DataFrame,
    *,
    sized_like: DataFrame | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add the count and mean rating of the product's reviews with a strictly earlier timestamp.

    Reviews with the same timestamp are excluded, so neither column leaks a review's own rating. Reviews with a
    null timestamp count as prior to all reviews of their product, including themselves.

    Skew is detected on ``sized_like``, a DataFrame with roughly the same products and timestamps that is cheaper
    to scan, such as the reviews before deduplication. ``slice_rows`` is the target maximum number of rows of one
    product per task. Both affect only partitioning, not the result.
    """
    skewed_keys = _find_skewed_slices(
        reviews if sized_like is None else sized_like, slice_rows
    )
    totals = (
        _add_prior_totals_by_slice(reviews, skewed_keys)
        if skewed_keys
        else _add_prior_totals(reviews, "product_id")
    )
    history_cols = {
        "product_prior_review_count": F.col("_reviews"),
        "product_prior_average_rating": F.try_divide("_stars", "_rated"),
    }
    return totals.withColumns(history_cols).drop(*_history_aggregates())


def _history_aggregates() -> dict[str, Column]:
    return {
        "_reviews": F.count("*"),
        "_rated": F.count("rating"),
        "_stars": F.sum("rating"),
    }


def _preceding_window(time_col: str, *partition_cols: str) -> WindowSpec:
    # The window frame ends at the current value minus one, so cast to decimal to avoid overflow.
    sort_key = F.col(time_col).cast("decimal(20,0)")
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _add_prior_totals(reviews: DataFrame, *partition_cols: str) -> DataFrame:
    window = _preceding_window("timestamp", *partition_cols)
    return reviews.withColumns(
        {name: agg.over(window) for name, agg in _history_aggregates().items()}
    )


def _add_prior_totals_by_slice(
    reviews: DataFrame, skewed_keys: list[list[int]]
) -> DataFrame:
    aggregates = _history_aggregates()
    sliced = _assign_slices(reviews, skewed_keys)
    slice_window = _preceding_window("_slice", "product_id")
    offsets = (
        sliced.filter(F.col("_level") > 0)
        .groupBy("product_id", "_slice")
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
        .withColumns(
            {f"_carried{name}": F.sum(name).over(slice_window) for name in aggregates}
        )
        .drop(*aggregates)
    )
    # Each skewed slice yields at most 256 child slices, plus one for null timestamps.
    max_slices = sum(map(len, skewed_keys)) * (2**_BITS_PER_LEVEL + 1)
    local_totals = _add_prior_totals(sliced, "product_id", "_slice", "_salt")
    joined = join_null_safe(
        local_totals,
        prepare_lookup(offsets, at_most=max_slices),
        ["_slice", "product_id"],
        "left",
    )

    # The null-timestamp slice falls in its own window frame, so its offsets already include its own rows.
    def combine_totals(name: str) -> Column:
        local_total = F.when(F.col("_slice").isNotNull(), F.col(name))
        return (F.zeroifnull(local_total) + F.zeroifnull(f"_carried{name}")).alias(name)

    return joined.select(*reviews.columns, *map(combine_totals, aggregates))


def _assign_slices(reviews: DataFrame, skewed_keys: list[list[int]]) -> DataFrame:
    """Assign each review to the widest non-skewed slice, identified by its start timestamp."""
    level = F.coalesce(
        *[
            F.when(~_slice_key(depth).isin(keys), depth)
            for depth, keys in enumerate(skewed_keys)
        ],
        F.lit(len(skewed_keys)),
    )
    return reviews.withColumn("_level", level).withColumns(
        {
            "_slice": _slice_start(F.least("_level", F.lit(_LEVELS[-1]))),
            # Reviews that share a skewed timestamp don't depend on each other, so they can be salted across tasks.
            "_salt": F.when(F.col("_level") > _LEVELS[-1], F.spark_partition_id()),
        }
    )


def _slice_start(level: Column) -> Column:
    prefix_mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), 64 - level * _BITS_PER_LEVEL
    )
    return F.when(level == 0, _MIN_LONG).otherwise(
        F.col("timestamp").bitwiseAND(prefix_mask)
    )


def _slice_key(level: Column | int) -> Column:
    return F.xxhash64("product_id", F.lit(level), _slice_start(F.lit(level)))


def _find_skewed_slices(reviews: DataFrame, slice_rows: int | None) -> list[list[int]]:
    """Return the keys of slices estimated to exceed ``slice_rows`` reviews, as one list per level that has any.

    The threshold defaults to half an average shuffle partition, so a level has at most twice as many keys as there
    are shuffle partitions, regardless of data size.
    """
    total_rows = reviews.count()
    num_partitions = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = slice_rows or max(_MIN_SLICE_ROWS, total_rows // (2 * num_partitions))
    if total_rows <= slice_rows:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
    skewed = (
        reviews.select("product_id", "timestamp")
        .sample(fraction, seed=0)
        .withColumn("level", F.explode(F.lit(list(_LEVELS))))
        .groupBy("level", _slice_key(F.col("level")).alias("key"))
        .count()
        .filter(F.col("count") > slice_rows * fraction)
        .collect()
    )
    return [
        [row.key for row in skewed if row.level == level]
        for level in sorted({row.level for row in skewed})
    ]
