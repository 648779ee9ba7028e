"""Count aggregations that handle empty groups."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(count_col: str, condition: Column | None = None) -> Column:
    """Sum a pre-aggregated count, optionally filtered by ``condition``. Return 0 if no rows match."""
    counts = (
        F.col(count_col) if condition is None else F.when(condition, F.col(count_col))
    )
    return F.coalesce(F.sum(counts), F.lit(0))


def window_sum(count_col: Column | str, *partition_cols: str) -> Column:
    """Sum a column over a window partitioned by ``partition_cols``.

    Each window partition is shuffled to a single task, so use this only on aggregated reports with one row per
    label or rule, never on review-level data.
    """
    return F.sum(count_col).over(Window.partitionBy(*partition_cols))
