"""All URLs in this module are synthetic test data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.queries import URL_RULES, url_verdicts
from reviewmill.llm.urls import (
    UrlRule,
    apply_rules,
    character_entropy,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)

URL_RULE_CASES = {
    "http://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/\n://b.com/": ("net", "/fr/\n://b.com/", "net/fr/", "block"),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://É.com:80/": ("É.com:80", "/", None, None),
    "http://telecom/": ("telecom", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(spark, seed, num_rows):
    """Generate URLs, labelled as blocked if they have a random hostname, the .invalid TLD, or a deep path with many query parameters."""
    rng, rows = random.Random(seed), []
    for _ in range(num_rows):
        is_random_host = rng.random() < 0.2
        tld = rng.choice(["test", "example", "invalid", "localhost"])
        path_depth = rng.randrange(1, 7)
        num_params = rng.randrange(6)
        host = (
            f"{rng.getrandbits(48):x}"
            if is_random_host
            else rng.choice(["news", "garden-tools", "citylibrary"])
        )
        url = f"https://{host}.{tld}{'/page' * path_depth}?{'&'.join(['k=v'] * num_params)}"
        rows.append(
            (
                url,
                is_random_host
                or tld == "invalid"
                or (path_depth > 3 and num_params > 2),
            )
        )
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_local_dataframe(
        spark, [(url,) for url in URL_RULE_CASES], "url string"
    )
    assert {
        row[0]: row[1:] for row in apply_rules(pages_df, URL_RULES).collect()
    } == URL_RULE_CASES
    tied_df = apply_rules(pages_df, [UrlRule("allow", "com"), UrlRule("block", "com")])
    assert {row.verdict for row in tied_df.collect()} == {"block", None}


def test_character_entropy_matches_shannon_formula(spark):
    for text, entropy in (
        make_documents_df(spark, EDGE_CASE_TEXTS[1:])
        .select("text", character_entropy(F.col("text")))
        .collect()
    ):
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert entropy == pytest.approx(-sum(p * math.log2(p) for p in probabilities))


def test_classifies_held_out_urls_accurately_without_python_udf(spark):
    classified_df = classify_urls(
        make_labelled_urls(spark, 2, 1000),
        train_url_model(make_labelled_urls(spark, 1, 2000), trees=5),
    )
    assert (
        classified_df.filter((F.col("verdict") == "block") != F.col("blocked")).count()
        <= 10
    )
    assert not uses_python_udf(classified_df)


def test_classifies_edge_cases_without_labels(spark):
    urls = [*URL_RULE_CASES, None, "http://a.test/" + "x/" * 100_000]
    pages_df = create_local_dataframe(
        spark, [(url, None) for url in urls], "url string, blocked boolean"
    )
    pages_df = with_conflicting_columns(
        pages_df, "host rule verdict page bins key keys label support block_probability"
    )
    model = train_url_model(pages_df)
    rows = classify_urls(pages_df, model, URL_RULES).collect()
    assert Counter(row.url for row in rows) == Counter(urls)
    for row in rows:
        assert (
            row.verdict == (URL_RULE_CASES.get(row.url, [None])[-1] or "allow")
            and row.block_probability == 0.5
        )
        assert row.page == row.bins == row.key == row.support == "mine"
    assert classify_urls(pages_df.limit(0), model).count() == 0


def test_model_predictions_agree_with_rules_on_sample_pages(spark, sf_dir):
    rows = url_verdicts(spark, sf_dir).collect()
    agrees_with_rule = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in rows
        if row.rule
    ]
    assert sum(agrees_with_rule) > 0.9 * len(agrees_with_rule) and {
        row.verdict for row in rows if not row.rule
    } == {"allow", "block"}
