import hashlib
import json
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.bpe import decode, encode, resolve_tokenizer_path
from reviewmill.llm.queries import bpe_round_trip
from reviewmill.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def load_tokenizer_and_reference(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    return Tokenizer(tokenizer_json), tokenizers.Tokenizer.from_str(tokenizer_json)


def assert_matches_reference(name, texts):
    tokenizer, reference = load_tokenizer_and_reference(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinst'.İß 1\n"), max_size=8))
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_shared_prefixes_and_repeated_characters(name):
    words = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product("aeso", repeat=length)
    ]
    assert_matches_reference(
        name,
        [
            " ".join(words),
            *(char * length for char in "a.-!0" for length in range(1, 70)),
        ],
    )


def test_matches_reference_on_basic_multilingual_plane():
    chars = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference(TOKENIZER_FILES[0], [f"A{char}{char}'s" for char in chars])


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip_losslessly(spark, packed):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "z" * 20_000]
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    result_df = decode(
        encode(
            with_conflicting_columns(
                make_documents_df(spark, texts), "ids decoded other"
            ),
            path,
            packed=packed,
        ),
        path,
    )
    assert {
        doc_id: row.decoded for doc_id, row in collect_by_id(result_df).items()
    } == {i: text or "" for i, text in enumerate(texts)}
    assert result_df.columns == [
        "doc_id",
        "text",
        "ids",
        "decoded",
        "other",
    ] and "Exchange" not in get_executed_plan(result_df)
    assert (
        decode(encode(make_documents_df(spark, []), path, packed=packed), path).count()
        == 0
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_local_dataframe(
        spark,
        [(0, None), (1, []), (2, [-5, 320, None, 10**6, 49407])],
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in decode(df, resolve_tokenizer_path()).collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_model_config():
    spec = json.loads(Path(resolve_tokenizer_path()).read_text())
    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))


def test_sample_document_digests_match_reference(spark, sf_dir):
    reference = load_tokenizer_and_reference(TOKENIZER_FILES[0])[1]
    rows = collect_by_id(bpe_round_trip(spark, sf_dir))
    for doc_id, text in read_document_texts(sf_dir).items():
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert tuple(rows[doc_id]) == (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )
