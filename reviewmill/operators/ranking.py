"""Ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmill.operators.joins import join_null_safe

_NUM_SALTS = 1024


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    id_col: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``. The unique ``id_col`` breaks ties.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before the shuffle.
    Above it, a salted first pass does the same.
    """

    def take_top_n(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*group_cols).orderBy(*order_by, id_col)
            ),
        )
        return ranked.filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, F.pmod(F.xxhash64(id_col), F.lit(_NUM_SALTS)))
    return take_top_n(df, *keys)


def rank_descending(
    df: DataFrame, key: str, score_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with the same key and a higher score, or null for a null score.

    Scores are expected to lie mostly between 0 and 1. Rows are pre-aggregated by score, and the running count is
    computed within narrow score buckets and then across buckets, so no task sorts a whole group.
    """
    bucket = F.floor(
        F.greatest(F.least(F.col(score_col), F.lit(1.0)), F.lit(0.0)) * 10_000
    )
    score_counts = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(key, score_col)
        .count()
        .withColumn("_band", bucket)
    )

    def count_higher(order_col: str, *group_cols: str) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("count").over(window), F.lit(0))

    buckets = score_counts.groupBy(key, "_band").agg(F.sum("count").alias("count"))
    buckets = buckets.select(
        key, "_band", count_higher("_band", key).alias("_in_higher_bands")
    )
    ranks = join_null_safe(score_counts, buckets, [key, "_band"], "inner").select(
        key,
        score_col,
        (F.col("_in_higher_bands") + count_higher(score_col, key, "_band") + 1).alias(
            rank_col
        ),
    )
    return join_null_safe(df, ranks, [score_col, key], "left")
