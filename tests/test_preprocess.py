import random
from statistics import fmean

import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.errors import MissingColumnsError
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.history import HISTORY_COLUMNS, add_product_history
from reviewmill.operators.preprocess import preprocess
from reviewmill.schemas import CANONICAL_REVIEW_SCHEMA
from tests.compare import assert_same_rows
from tests.odd_tables import EDGE_CASE_TIMESTAMPS
from tests.rows import MS_PER_DAY, NEW_YEAR_2024_MS, make_df, make_review


def test_deduplicate_keeps_most_helpful_version_with_nulls_last(spark):
    votes = {"a": [1, 7, None], "b": [None, -(2**63)], "c": [None, None]}
    rows = [
        make_review(review_id, helpful_votes=count)
        for review_id, counts in votes.items()
        for count in counts
    ]
    deduplicated_df = deduplicate(make_df(spark, rows, CANONICAL_REVIEW_SCHEMA))
    assert deduplicated_df.columns == CANONICAL_REVIEW_SCHEMA.names
    assert_same_rows(
        deduplicated_df.select("review_id", "helpful_votes"),
        [("a", 7), ("b", -(2**63)), ("c", None)],
    )


def test_deduplicate_tie_breaking_is_independent_of_order_and_batching(spark):
    rows = [
        make_review(f"r{i % 5}", review_title=f"Title {i}", rating=i % 3)
        for i in range(40)
    ]
    expected_df = deduplicate(make_df(spark, rows, CANONICAL_REVIEW_SCHEMA))
    first_df, second_df = (
        deduplicate(make_df(spark, batch, CANONICAL_REVIEW_SCHEMA))
        for batch in (rows[:16:-1], rows[:17])
    )
    assert_same_rows(deduplicate(first_df.union(second_df).repartition(3)), expected_df)
    assert all(row.asDict() in rows for row in expected_df.collect())


def brute_force_history(rows):
    for product, timestamp, rating in rows:
        prior_ratings = [
            other_rating
            for other_product, other_timestamp, other_rating in rows
            if other_product == product
            and (
                other_timestamp is None
                or (timestamp is not None and other_timestamp < timestamp)
            )
        ]
        non_null_ratings = [value for value in prior_ratings if value is not None]
        yield product, timestamp, rating, len(prior_ratings), (
            fmean(non_null_ratings) if non_null_ratings else None
        )


@pytest.fixture(scope="module")
def timeline():
    rng = random.Random(3)

    def random_timestamp():
        offset_ms = rng.randrange(
            rng.choice([1, 3, 300, MS_PER_DAY, 2000 * MS_PER_DAY])
        )
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else NEW_YEAR_2024_MS + offset_ms
        )

    products = ["hot"] * 6 + [None, None, "b", "c"]
    return [
        (rng.choice(products), random_timestamp(), rng.choice([None, 1.0, 4.5, 5.0]))
        for _ in range(600)
    ]


@pytest.mark.parametrize("slice_rows", [None, 200, 40, 3])
def test_history_matches_brute_force_for_any_slice_size(spark, timeline, slice_rows):
    reviews_df = create_local_dataframe(
        spark, timeline, "product_id string, timestamp long, rating double"
    ).repartition(5)
    assert_same_rows(
        add_product_history(reviews_df, slice_rows=slice_rows),
        brute_force_history(timeline),
    )


def test_history_is_correct_with_inaccurate_size_estimate(spark, timeline, configure):
    configure(
        {
            "spark.reviewmill.maxBroadcastRows": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    reviews_df = create_local_dataframe(
        spark, timeline, "product_id string, timestamp long, rating double"
    )
    biased_sample_df = reviews_df.filter("product_id = 'b' OR timestamp IS NULL")
    assert_same_rows(
        add_product_history(reviews_df, sized_like=biased_sample_df, slice_rows=5),
        brute_force_history(timeline),
    )


def test_history_excludes_duplicates_and_blank_reviews(spark):
    rows = [
        make_review("first", timestamp=1, rating=1.0),
        make_review("first", timestamp=1, rating=3.0, helpful_votes=2),
        make_review("blank", timestamp=2, review_text=" <br> "),
        make_review("last", timestamp=3, review_text=" Nice<br />pair "),
    ]
    processed_df = preprocess(make_df(spark, rows, CANONICAL_REVIEW_SCHEMA))
    assert_same_rows(
        processed_df.select(
            "review_id",
            "review_text",
            "cleaned_review_text",
            "review_word_count",
            *HISTORY_COLUMNS,
        ),
        [
            ("first", "Works great", "Works great", 2, 0, None),
            ("last", " Nice<br />pair ", "Nice pair", 2, 1, 3.0),
        ],
    )
    added_types = [dtype for _, dtype in processed_df.dtypes[8:]]
    assert added_types == [
        "string",
        "timestamp",
        "date",
        "int",
        "int",
        "bigint",
        "double",
    ]


def test_preprocess_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="rating, review_title"):
        preprocess(
            make_df(spark, [make_review("a")], CANONICAL_REVIEW_SCHEMA).drop(
                "rating", "review_title"
            )
        )


def test_history_distinguishes_two_smallest_timestamps(spark):
    reviews_df = make_df(
        spark,
        [make_review(str(offset), timestamp=offset - 2**63) for offset in range(2)],
        CANONICAL_REVIEW_SCHEMA,
    )
    assert_same_rows(
        add_product_history(reviews_df).select("review_id", HISTORY_COLUMNS[0]),
        [("0", 0), ("1", 1)],
    )
