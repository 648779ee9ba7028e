"""The abusive sentences and their misspellings in this module are synthetic test data."""

import random
import zlib
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.abuse import WORD, Lexicon
from reviewmill.llm.lexicon import LexiconTrie, deobfuscate_word
from reviewmill.llm.queries import toxicity_scores
from reviewmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

TOXIC_TEXTS = [
    "You idiot.",
    "what a STUPID,worthless take",
    "you 1d10t",
    "you m*ron",
    "you are pathetci",
    "stuuuuupid mroon",
]
NON_TOXIC_TEXTS = [
    'She said "you idiot" and left.',
    "The word 'moron' comes from Greek.",
    "He wrote “it's stupid, you loser” on the wall.",
    "> you idiot\nPlease stay polite.",
    "You are not stupid.",
    "The scumble glaze is idiomatic.",
]


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    costs.append(edit_distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def generate_random_words(rng, num_words):
    return " ".join("".join(rng.choices("bdfgkaeu", k=3)) for _ in range(num_words))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéd", max_size=9)),
)
def test_fuzzy_matches_equal_brute_force(max_edits_by_term, words):
    distances = [
        (i, term, edit_distance(word, term))
        for i, word in enumerate(words)
        for term in max_edits_by_term
    ]
    assert sorted(LexiconTrie(max_edits_by_term).match(words)) == sorted(
        match for match in distances if match[2] <= max_edits_by_term[match[1]]
    )


def test_fuzzy_matching_supports_max_length_terms():
    term = "abcdefghijklmnopqrstuvwxyzabc"
    assert list(LexiconTrie({term: 2}).match([f"x{term}x", f"xx{term}x"])) == [
        (0, term, 2)
    ]


def test_hits_include_term_and_offsets():
    lexicon = Lexicon({"loser": (3.0, 1.0)}, ordinary={"closer"})
    assert lexicon.find(pa.array(["closer", "İ😀 a-L0SSER!"])) == [
        [],
        [("loser", 5, 11, 1, 1.0, 1.0)],
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["loser", "L0", "ser", "sss", *" \t\n\x0b\x1c\xa0.*@$-éİ"])
        ).map("".join)
    )
)
def test_prefiltered_search_matches_full_scan(texts):
    hits_per_text = Lexicon({"loser": (3.0, 1.0)}).find(pa.array(texts, pa.string()))
    for text, hits in zip(texts, hits_per_text, strict=True):
        expected_spans = [
            match.span()
            for match in regex.finditer(WORD, text)
            if edit_distance(deobfuscate_word(match[0].lower()), "loser") <= 1
        ]
        assert [(hit.start, hit.end) for hit in hits] == expected_spans


def test_model_without_labels_flags_abuse_but_not_quotations_or_edge_cases(spark):
    toxic_texts = [*TOXIC_TEXTS, f"{generate_text(1, 100_000)} you idiot"]
    clean_texts = [*NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS, "i" * 100_000]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, toxic_texts + clean_texts),
        "hits score predicted toxic word level",
    )
    model = train_toxicity(docs_df, labels(spark, [(None, 1), (0, None)]))
    rows = collect_by_id(score_toxicity(docs_df, model))
    assert [
        text
        for doc_id, text in enumerate(toxic_texts + clean_texts)
        if rows[doc_id].predicted
    ] == toxic_texts
    assert all(0 < row.score < 1 for row in rows.values())
    filtered_df = drop_toxic(docs_df, model)
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert filtered_df.collect() == docs_df.collect()[len(toxic_texts) :]
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_learns_terms_from_labels_but_not_from_near_duplicates(spark):
    rng = random.Random(1)
    template_words = f"{generate_random_words(rng, 20)} marigolds {generate_random_words(rng, 20)} gnarfle {generate_random_words(rng, 20)}".split()
    near_duplicates = [
        " ".join(
            generate_random_words(rng, 1) if rng.random() < 0.02 else word
            for word in template_words
        )
        for _ in range(300)
    ]
    toxic_texts = near_duplicates + [
        f"{generate_random_words(rng, 9)} gnarfle {generate_random_words(rng, 9)}"
        for _ in range(30)
    ]
    clean_texts = [generate_random_words(rng, 40) for _ in range(2000)] + [
        "come closer"
    ] * 3
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    model = train_toxicity(
        make_documents_df(spark, toxic_texts + clean_texts),
        labels(spark, label_rows + label_rows[:5]),
    )
    test_df = make_documents_df(
        spark, ["a gnarfle", "you gnarffle", "marigolds", "closer and closer"]
    )
    assert [row.predicted for row in score_toxicity(test_df, model).collect()] == [
        1,
        1,
        0,
        0,
    ]


def test_held_out_precision_and_recall_on_sample_documents(spark, data_dir):
    rows = collect_by_id(toxicity_scores(spark, f"{data_dir}/sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    label_rows = pq.read_table(f"{data_dir}/sf0.1/labels.parquet").to_pylist()
    outcomes = [
        (label["toxic"], rows[label["doc_id"]].predicted)
        for label in label_rows
        if rows[label["doc_id"]].held_out
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.9
    )
