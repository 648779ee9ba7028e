import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm.bpe import resolve_tokenizer_path
from reviewmill.llm.frames import estimate_num_shards
from reviewmill.llm.packing import (
    solve_subset_sum,
    pack_pieces,
    pack_sequences,
    plan_sequences,
)
from reviewmill.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_is_optimal(counts, capacity):
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    subset_sums = map(
        sum,
        product(
            *(range(0, length * count + 1, length) for length, count in counts.items())
        ),
    )
    assert subset <= Counter(counts) and sum(subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_uses_every_piece_once(counts):
    plan = list(plan_sequences(counts, 40))
    assert (
        Counter(length for lengths, repeats in plan for length in lengths * repeats)
        == counts
    )
    assert all(sum(lengths) <= 40 for lengths, _ in plan)


def test_plan_outperforms_first_fit_and_returns_repeat_counts():
    assert list(plan_sequences({4: 10**12, 3: 2 * 10**12}, 10)) == [([4, 3, 3], 10**12)]


def test_packing_edge_cases_is_lossless_and_independent_of_order_and_partitioning(
    spark, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *["the same length again"] * 100,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids shard start length offset sequence_id"
    )
    packed_df = pack_pieces(
        docs_df, resolve_tokenizer_path(), 1, capacity=64, shard_bytes=40_000
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    expected = Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(ids_of(text))
    )
    assert expected == Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            struct.unpack(f"<{piece.length}I", piece.ids), piece.start
        )
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64 and sum(lengths) > 0.99 * 64 * len(lengths)
    repacked_df = pack_pieces(
        make_documents_df(spark, rows[::-1], 1),
        resolve_tokenizer_path(),
        1,
        capacity=64,
        shard_bytes=40_000,
    )
    assert Counter(map(repr, repacked_df.collect())) == Counter(map(repr, pieces))


def test_documents_can_be_reconstructed_from_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(40))]
    pieces_by_doc = defaultdict(dict)
    for row in pack_sequences(
        make_documents_df(spark, texts),
        resolve_tokenizer_path(),
        1,
        capacity=50,
        shard_bytes=5000,
    ).collect():
        assert len(row.ids) == row.n_tokens == sum(row.lengths) <= 50
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, accumulate(row.lengths)
        ):
            pieces_by_doc[doc_id][start] = row.ids[end - length : end]
    for doc_id, text in enumerate(texts):
        assert [
            token
            for _, token_ids in sorted(pieces_by_doc[doc_id].items())
            for token in token_ids
        ] == ids_of(text)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_all_packed_without_shard_skew(spark, ids_of, doc_id):
    docs_df = make_documents_df(spark, [(doc_id, "the same row again")] * 2000)
    packed_df = pack_pieces(docs_df, resolve_tokenizer_path(), 1, shard_bytes=10_000)
    num_shards = estimate_num_shards(docs_df, 10_000)
    pieces = packed_df.collect()
    assert sum(sequence_lengths(pieces)) == 2000 * len(ids_of("the same row again"))
    assert (
        max(Counter(piece.sequence_id % num_shards for piece in pieces).values())
        < 1.5 * 2000 / num_shards
        < 500
    )
    assert "Sort [doc_id" in get_executed_plan(packed_df)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_sequences(
            make_documents_df(spark, []), resolve_tokenizer_path(), 1
        ).count()
        == 0
    )


def test_sample_documents_need_little_padding(spark, sf_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text) for doc_id, text in read_document_texts(sf_dir).items()
    }
    pieces = packed_pieces(spark, sf_dir).collect()
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 2048 * len(lengths)
        and max(lengths) == 2048
    )
