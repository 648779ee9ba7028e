"""Approximate reports on raw reviews, for sizing jobs and testing rules before a full run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.functions.identity import DEFAULT_SEED, SEEDED_HASH_BITS, seeded_hash
from reviewmill.functions.measures import window_sum
from reviewmill.functions.outcomes import outcome
from reviewmill.functions.text import tokens
from reviewmill.labels import ABSTAIN, CONFLICT
from reviewmill.operators.joins import prepare_lookup
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews
from reviewmill.rules import RuleSet

# HyperLogLog sketches use up to 2**14 registers (0.8% standard error). At low cardinality they stay small and exact.
_SKETCH_BITS = 14

# Expected sample count of a value at the heavy-hitter threshold. The chance of half as many or fewer is below 1e-20.
_SAMPLES_PER_HEAVY_HITTER = 400


def estimate_reviewers_per_product(raw: DataFrame) -> DataFrame:
    """Return the exact review count and approximate distinct user count for each product."""
    # Hash the ids because sketches ignore empty strings, which are valid ids here.
    user_hash = F.when(F.isnotnull("user_id"), F.xxhash64("user_id"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, _SKETCH_BITS))
    return (
        raw.filter(F.isnotnull("parent_asin"))
        .groupBy(F.col("parent_asin").alias("product_id"))
        .agg(
            F.count("*").alias("reviews"),
            F.least(estimate, F.count("user_id")).alias("approx_reviewers"),
        )
    )


def compute_length_quantiles(
    raw: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Compute quantiles of cleaned text length, in characters and words, for each rating.

    Lengths are small integers, so a histogram is as compact as a sketch, is exact, and can be merged in parallel.
    """
    lengths = clean_reviews(raw, "text").select(
        "rating",
        F.posexplode(F.array("review_length_chars", "review_word_count")).alias(
            "measure", "length"
        ),
    )
    window = Window.partitionBy("rating", "measure")

    def min_length(measure_index: int) -> Column:
        return F.min(F.when(F.col("measure") == measure_index, F.col("length")))

    return (
        lengths.groupBy("rating", "measure", "length")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(window.orderBy("length")),
                "reviews": F.sum("count").over(window),
            }
        )
        .withColumn("quantile", F.explode(F.lit(list(quantiles))))
        .filter(F.col("up_to") / F.col("reviews") >= F.col("quantile"))
        .groupBy("rating", "quantile", "reviews")
        .agg(min_length(0).alias("approx_chars"), min_length(1).alias("approx_words"))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find the values in the given string columns that account for at least ``min_share`` of all rows.

    Candidates are selected from a sample, and a full pass counts only those, so the long tail is never shuffled.
    """
    key_cols = ["column_name", "key_value"]
    total_rows = df.count()
    min_count = min_share * total_rows
    fraction = min(1.0, _SAMPLES_PER_HEAVY_HITTER / max(min_count, 1))

    def unpivot_columns(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot([], list(columns), *key_cols)

    sample_counts = (
        unpivot_columns(df.select(*columns).sample(fraction, DEFAULT_SEED))
        .groupBy(*key_cols)
        .count()
    )
    candidates = sample_counts.filter(
        F.col("count") >= min_count * fraction / 2
    ).select(*key_cols)
    return (
        unpivot_columns(df)
        .join(prepare_lookup(candidates), key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("approx_rows"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(F.try_divide("approx_rows", "total_rows") >= min_share)
    )


def estimate_vocabulary_growth(raw: DataFrame) -> DataFrame:
    """Return review and token counts per year, with approximate yearly and cumulative distinct term counts."""
    yearly_stats = (
        clean_reviews(raw, "text")
        .filter(F.isnotnull("review_date"))
        .select(
            F.year("review_date").alias("review_year"),
            F.posexplode_outer(tokens(F.col("cleaned_review_text"))),
        )
        .groupBy("review_year")
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("reviews"),
            F.count("col").alias("tokens"),
            F.hll_sketch_agg(
                F.when(F.isnotnull("col"), F.xxhash64("col")), _SKETCH_BITS
            ).alias("terms"),
        )
    )
    cumulative_sketch = F.hll_union_agg("terms").over(Window.orderBy("review_year"))
    return yearly_stats.select(
        "review_year",
        "reviews",
        "tokens",
        F.hll_sketch_estimate("terms").alias("approx_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_terms_to_date"),
    )


def estimate_label_shares(
    raw: DataFrame, rules: RuleSet, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the share of each labeling outcome from a random sample of the raw reviews with non-empty text.

    ``raw`` must be read directly from Parquet. Rows are sampled by a hash of file name, file size and row index, so
    the sample doesn't depend on how the scan is partitioned, and duplicate reviews are sampled independently.
    """
    metadata = raw.metadataColumn("_metadata")
    row_hash = seeded_hash(
        F.struct(metadata.file_name, metadata.file_size, metadata.row_index),
        seed,
        "preview",
    )
    sample = clean_reviews(
        raw.filter(row_hash / 2.0**SEEDED_HASH_BITS < fraction), "text"
    )
    outcome_counts = (
        add_weak_labels(sample, rules).groupBy(outcome().alias("outcome")).count()
    )
    outcomes = create_local_dataframe(
        raw.sparkSession,
        [[name] for name in (*rules.labels, ABSTAIN, CONFLICT)],
        "outcome string",
    )
    review_count = F.zeroifnull("count")
    return outcomes.join(outcome_counts, "outcome", "left").select(
        "outcome",
        window_sum(review_count).alias("sample_size"),
        review_count.alias("sample_reviews"),
        F.try_divide(review_count, window_sum(review_count)).alias("estimated_share"),
    )
