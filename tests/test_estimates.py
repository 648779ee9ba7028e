"""Tests that approximate reports match the exact values within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmill.operators import estimates
from reviewmill.queries import annotation, ingestion, weak_labels
from reviewmill.queries.annotation_sql import WEAK_LABEL_PRECISION
from reviewmill.queries.tables_sql import LOWERCASE_TEXT, OUTCOME, cleaned, labeled
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb

USABLE_REVIEWS_SQL = cleaned("raw_reviews", "text")


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    return {
        key: values for key, *values in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def test_reviewers_per_product(spark, folder):
    counts_sql = "count(*), count(DISTINCT user_id)"
    exact = query_exact_values(
        folder,
        f"SELECT parent_asin, {counts_sql} FROM raw_reviews WHERE parent_asin NOTNULL GROUP BY 1",
    )
    for (
        product_id,
        review_count,
        approx_reviewers,
    ) in ingestion.approx_reviewers_per_product(spark, folder).collect():
        exact_reviews, exact_reviewers = exact.pop(product_id)
        assert (review_count, approx_reviewers) == (
            exact_reviews,
            pytest.approx(exact_reviewers, rel=0.03),
        )
    assert not exact


def test_sketches_stay_accurate_for_large_groups(spark):
    raw_df = spark.range(600_000).selectExpr(
        "'hot' AS parent_asin", "string(id % 200000) AS user_id"
    )
    assert estimates.estimate_reviewers_per_product(
        raw_df
    ).first().approx_reviewers == pytest.approx(200_000, rel=0.03)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 1000 == 0, "just heavy")
        .when(row_id % 3 == 0, None)
        .otherwise(row_id.cast("string"))
    )
    keys_df = spark.range(2_000_000).select(key.alias("key"))
    assert_same_rows(
        estimates.find_heavy_hitters(keys_df, ["key"]),
        [("key", "just heavy", 2000, 2_000_000)],
    )


def test_length_quantiles(spark, folder):
    lengths_sql = "list(review_length_chars), list(review_word_count)"
    exact = query_exact_values(
        folder,
        f"SELECT rating::VARCHAR, {lengths_sql} FROM {USABLE_REVIEWS_SQL} GROUP BY 1",
    )
    rows = ingestion.approx_length_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(exact)
    for row in rows:
        exact_lengths = exact[None if row.rating is None else str(row.rating)]
        for estimate, values in zip(
            row[-2:], map(np.array, exact_lengths), strict=True
        ):
            assert row.reviews == len(values) and estimate in values
            assert (
                np.mean(values < estimate) - 0.005
                <= row.quantile
                <= np.mean(values <= estimate) + 0.005
            )


def test_vocabulary_growth(spark, folder):
    tokens_sql = (
        rf"flatten(list(regexp_extract_all({LOWERCASE_TEXT}, '[\pL\pN_]{{2,}}')))"
    )
    by_year_sql = f"SELECT year(review_date), count(*), {tokens_sql} FROM {USABLE_REVIEWS_SQL} WHERE review_date NOTNULL GROUP BY 1"
    exact = query_exact_values(folder, by_year_sql)
    cumulative_vocabulary = set()
    for row in sorted(ingestion.approx_vocabulary_growth(spark, folder).collect()):
        review_count, tokens = exact.pop(row.review_year)
        cumulative_vocabulary.update(tokens)
        assert (row.reviews, row.tokens) == (review_count, len(tokens))
        assert row[-2:] == pytest.approx(
            (len(set(tokens)), len(cumulative_vocabulary)), rel=0.03
        )
    assert not exact


def test_sampled_label_shares(spark, folder, configure):
    exact = query_exact_values(
        folder,
        f"SELECT {OUTCOME}, count(*) FROM {labeled(USABLE_REVIEWS_SQL)} GROUP BY 1",
    )
    population_size = sum(count for (count,) in exact.values())
    rows = weak_labels.sampled_label_shares(spark, folder).collect()
    sample_size = sum(row.sample_reviews for row in rows)
    assert sample_size == pytest.approx(
        population_size / 10, abs=1.5 * math.sqrt(population_size)
    )
    assert {row.outcome for row in rows} >= exact.keys() | {"USABILITY_SETUP"}
    for row in rows:
        assert row.sample_size == sample_size
        (review_count,) = exact.get(row.outcome, [0])
        assert row.estimated_share == pytest.approx(
            review_count / population_size, abs=2.5 / math.sqrt(sample_size)
        )
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    assert_same_rows(weak_labels.sampled_label_shares(spark, folder), rows)


def test_bootstrap_intervals_approximate_binomial_quantiles(spark, folder):
    intervals_df = annotation.weak_precision_intervals(spark, folder)
    counts_sql = f"SELECT * EXCLUDE (overall_agreement) FROM ({WEAK_LABEL_PRECISION})"
    assert_matches_sql(
        intervals_df.drop("precision_low", "precision_high"), folder, counts_sql
    )
    for _, total, _, precision, *bounds in intervals_df.collect():
        binomial_pmf = [
            math.comb(total, k) * precision**k * (1 - precision) ** (total - k)
            for k in range(total + 1)
        ]
        expected_bounds = (
            np.searchsorted(np.cumsum(binomial_pmf), [0.025, 0.975]) / total
        )
        assert bounds == pytest.approx(
            expected_bounds, abs=0.25 / math.sqrt(total) + 1 / total
        )
    assert_same_rows(annotation.weak_precision_intervals(spark, folder), intervals_df)
