"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_KEY = "spark.reviewmill.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

# The length of a review id.
_TEXT_BYTES_PER_ROW = 64


def row_weight(*text_cols: Column | str) -> Column:
    """Return a row's weight against the broadcast row limit: one per 64 bytes of text, with a minimum of one."""
    num_bytes = sum(
        (F.zeroifnull(F.octet_length(column)) for column in text_cols),
        F.lit(0).cast("long"),
    )
    return F.greatest(F.ceil(num_bytes / _TEXT_BYTES_PER_ROW), F.lit(1))


def estimate_broadcast_size(df: DataFrame) -> int:
    """Sum ``row_weight`` over all rows. Ids and terms can be any length, so row count alone doesn't bound the size."""
    text_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    return (
        (df.agg(F.sum(row_weight(*text_cols))).first()[0] or 0)
        if text_cols
        else df.count()
    )


def prepare_lookup(lookup: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast or rebalance hint to the narrow, unique-keyed side of a many-to-one join.

    The lookup is broadcast if ``estimate_broadcast_size`` is within the limit. The estimate is skipped if the upper
    bound ``at_most`` is already within it. Otherwise both sides are shuffled. AQE splits a skewed key only between
    two plain shuffles, so the lookup is rebalanced to discard the partitioning left by deduplicating its keys.
    """
    limit = int(
        lookup.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_BROADCAST_ROWS)
        )
    )
    if (at_most is not None and at_most <= limit) or estimate_broadcast_size(
        lookup
    ) <= limit:
        return F.broadcast(lookup)
    return lookup.hint("rebalance")


def distinct_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys, prepared for a semi or anti join. ``df`` should be cheap to scan."""
    return prepare_lookup(
        df.select(key).dropna().distinct(),
        at_most=estimate_broadcast_size(df.select(key)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
