import random
from itertools import combinations

import numpy as np
import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm import near_duplicates
from reviewmill.llm.components import connected_components
from reviewmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from reviewmill.llm.queries import near_duplicate_groups
from reviewmill.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from reviewmill.llm.shingles import circulant_minhash
from reviewmill.operators.joins import MAX_BROADCAST_ROWS_KEY
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)


def brute_force_near_duplicates(texts):
    tokenized_texts = [tokenize_lowercase(text) for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized_texts
    ]
    group_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 75 * len(shingle_sets[left] | shingle_sets[right]):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id, 1)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def make_borderline_texts():
    """Build near-threshold copies, a chain of edits, texts sharing a passage, and pairs at and just below 75% Jaccard similarity."""
    rng = random.Random(1)
    edit_chain = [generate_text(2, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    edited_copies = [
        apply_random_edits(generate_text(1, 120), rng, rng.randrange(1, 6))
        for _ in range(200)
    ]
    overlapping_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + i, rng.randrange(3, 40))}"
        for i in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *edited_copies,
        *overlapping_texts,
        generate_text(4, 104),
        generate_text(4, 79),
        generate_text(5, 104),
        generate_text(5, 78),
        "ONE",
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_broadcast_disabled(spark, configure):
    configure(
        {MAX_BROADCAST_ROWS_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    texts = make_borderline_texts()
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(tile_shingles=5000)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(texts))


def test_comparisons_are_bounded_for_large_group_and_shared_passage(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    edited_copies = [
        apply_random_edits(generate_text(1, 100), rng, 1) for _ in range(1500)
    ]
    overlapping_texts = [
        f"{generate_text(2, 80)} {generate_text(seed, 20)}" for seed in range(100, 1600)
    ]
    assert (
        group_near_duplicates(
            make_documents_df(spark, edited_copies + overlapping_texts)
        )
        .filter("kept")
        .count()
        == 1501
    )
    assert sum(pair_counts) <= 3 * 3000


def test_deduplication_handles_edge_cases_and_preserves_columns(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, None),
        (4, None),
        (5, ""),
        (None, "a"),
        (None, "a"),
        (7, "b"),
        (7, "b"),
    ]
    rows += [
        (8, "B"),
        (9, "one text"),
        (9, "another text"),
        (-(2**63), "c"),
        (2**63 - 1, "c"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "id row version kept component bucket hub n_shingles",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "mine") for doc_id in (1, 3, 4, 5, None, None, 7, 9, -(2**63))],
    )


def test_circulant_minhash_matches_independent_permutation_statistics():
    rng = np.random.default_rng(1)
    signature_matches = []
    for _ in range(2000):
        shingles = rng.integers(0, 2**64, 80, np.uint64)
        signature_matches.append(
            circulant_minhash(shingles[:70], 160)
            == circulant_minhash(shingles[10:], 160)
        )
    band_match_counts = (
        np.reshape(signature_matches, (2000, 40, 4)).all(axis=2).sum(axis=1)
    )
    assert (
        np.mean(signature_matches) == pytest.approx(0.75, abs=0.005)
        and band_match_counts.min() > 0
    )
    assert band_match_counts.mean() == pytest.approx(40 * 0.75**4, rel=0.02)
    assert band_match_counts.var() == pytest.approx(
        40 * 0.75**4 * (1 - 0.75**4), rel=0.1
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 900), 999)
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_sample_document_groups_match_sql(spark, sf_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sf_dir), sf_dir, NEAR_DUPLICATE_GROUPS
    )
