import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewmill.llm.hash_arrays import (
    ShardedHashTable,
    MemoryMappedTable,
    get_shard_ids,
)
from reviewmill.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from reviewmill.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    tokenize_lowercase,
    get_executed_plan,
    read_document_texts,
    with_conflicting_columns,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of an interpolated modified Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram_size in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            self.discounts[ngram_size] = (
                [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [None] * (self.order - 1) + tokenize_lowercase(text) + [""]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        if ngram[:-1] not in self.sums:
            return self.chance(ngram[1:])
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.chance(ngram[1:])
        ) / total

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def generate_markov_text(seed, num_words):
    """Generate synthetic text in which each word depends on the previous word."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"W{(state := (3 * state + int(rng.paretovariate(1.2))) % 1999)}"
        for _ in range(num_words)
    )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_markov_text(0, 10_000),
    *(generate_markov_text(seed, seed) for seed in range(80)),
]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in (None, None), ("w1", "w4"), ("unseen", "w1"):
        assert sum(
            model.chance((*context, word)) for word in [*model.followers[()], "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_memory_mapped_and_shuffled_scores_match_reference(spark, order):
    conflicting_columns = "shard block bundle score size"
    model = train_language_model(
        with_conflicting_columns(
            make_documents_df(spark, TRAINING_TEXTS), conflicting_columns
        ),
        order,
        shard_bytes=15_000,
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_markov_text(100, 50_000), "unseen words only"]
        ),
        (None, "w1 w4"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), conflicting_columns
    )
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    mapped_df = score_documents(docs_df, model)
    shuffled_df = score_documents(docs_df, model, max_mapped_bytes=0)
    assert "Exchange" not in get_executed_plan(
        mapped_df
    ) and "Exchange" in get_executed_plan(shuffled_df)
    assert_same_rows(
        mapped_df.select("doc_id", "score"),
        [(doc_id, reference.score(text)) for doc_id, text in rows],
    )
    assert_same_rows(shuffled_df, mapped_df)


def test_saved_model_loads_in_new_session(spark, tmp_path):
    train_language_model(
        make_documents_df(spark, TRAINING_TEXTS),
        2,
        shard_bytes=30_000,
        path=f"{tmp_path}/a model",
    )
    session = spark.newSession()
    reference = ReferenceKneserNey(TRAINING_TEXTS, 2)
    scores_df = score_documents(
        make_documents_df(session, EDGE_CASE_TEXTS),
        LanguageModel.load(session, f"{tmp_path}/a model"),
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        list(enumerate(map(reference.score, EDGE_CASE_TEXTS))),
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert tuple(score_documents(make_documents_df(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert score_documents(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("open_shards", [1, 3])
def test_sharded_hash_table_round_trip(tmp_path, monkeypatch, whole_keys, open_shards):
    monkeypatch.setattr("reviewmill.llm.hash_arrays._MAPPED_SHARDS", open_shards)
    rng = np.random.default_rng(1)
    table = ShardedHashTable(str(tmp_path), 3, 2, whole_keys)
    keys = np.sort(rng.integers(0, 2**64, 20_000, np.uint64))
    is_stored = (rng.random(len(keys)) < 0.5) & (get_shard_ids(keys, 3) != 1)
    values = rng.integers(1, 2**40, (2, len(keys))) * is_stored
    for shard in range(3):
        key_indices = rng.permutation(
            np.flatnonzero(is_stored & (get_shard_ids(keys, 3) == shard))
        )
        table.write(shard, keys[key_indices], values[:, key_indices])
    mapped_table = MemoryMappedTable(table)
    for _ in range(2):
        assert (mapped_table.look_up(keys) == values).all() and len(
            mapped_table._shards
        ) == open_shards


def test_sample_document_scores_match_reference(spark, sf_dir):
    texts = read_document_texts(sf_dir)
    rows = collect_by_id(language_model_scores(spark, sf_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    unigram_counts = Counter(
        word for text in training_texts for word in [*tokenize_lowercase(text), ""]
    )
    total_tokens = unigram_counts.total()
    reference = ReferenceKneserNey(training_texts, 3)
    for doc_id, text in texts.items():
        token_counts = [
            unigram_counts[word] for word in [*tokenize_lowercase(text), ""]
        ]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert rows[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
            pytest.approx(base_score),
        )
    assert all(
        rows[doc_id].score == pytest.approx(reference.score(texts[doc_id]))
        for doc_id in held_out_ids
    )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
