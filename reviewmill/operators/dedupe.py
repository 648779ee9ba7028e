"""Review deduplication.

The retained version is the minimum over a total order, which allows partial aggregation: a review with millions of
duplicates shuffles one row per task. For the same reason, subsets can be deduplicated separately and then merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECEDENCE = "_precedence"


def with_precedence(
    reviews: DataFrame, content_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add a precedence column whose smallest value marks the version to keep.

    Rows are ordered by helpful votes descending, nulls last. Ties are broken by the smallest SHA-256 of
    ``content_cols`` (all columns by default) serialized as JSON, which is independent of row and column order.
    """
    fingerprint = F.sha2(
        F.to_json(
            F.struct(*sorted(content_cols or reviews.columns)),
            {"ignoreNullFields": "true"},
        ),
        256,
    )
    precedence = F.struct(
        F.isnull("helpful_votes").alias("no_votes"),
        F.bitwise_not("helpful_votes").alias("fewer_votes"),
        F.unhex(fingerprint).alias("fingerprint"),
    )
    return reviews.withColumn(PRECEDENCE, precedence)


def keep_best_per_key(
    ranked: DataFrame, keys: Sequence[str] = ("review_id",), **aggs: Column
) -> DataFrame:
    """Return the row with the smallest precedence value for each key, plus ``aggs`` computed over all its versions."""
    output_cols = [
        name for name in ranked.columns if name != PRECEDENCE and name not in aggs
    ]
    best_row = F.min_by(
        F.struct(*[name for name in output_cols if name not in keys]), PRECEDENCE
    )
    grouped = ranked.groupBy(*keys).agg(
        best_row.alias("_best"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped.select(
        *[name if name in keys else f"_best.`{name}`" for name in output_cols], *aggs
    )


def deduplicate(reviews: DataFrame) -> DataFrame:
    """Keep the version with the most helpful votes for each review_id, preserving column order."""
    return keep_best_per_key(with_precedence(reviews))
