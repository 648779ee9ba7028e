"""Every key, token and password here is made up for the tests: only their structure is real."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm.key_formats import detect_private_key_kind
from reviewmill.llm.queries import secret_spans
from reviewmill.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def token(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6571")))
KEYS = {
    "rsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(size)) for size in range(64, 72)),
    ),
    "dsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(size)) for size in range(64, 69)),
    ),
    "ec": encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(32))),
    "pkcs": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(57))),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(random_bytes(51), b"same" * 2 + random_bytes(80)),
}
PUBLIC_KEY = encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, random_bytes(33)))


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


def reference_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, shortest in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= shortest
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
def test_keys_are_confirmed_in_every_encoding_unless_their_lengths_are_off(kind):
    for write in (
        encode_pem,
        lambda data: encode_pem(data, "\\n"),
        b64,
        bytes.hex,
        lambda data: "0x" + data.hex().upper(),
    ):
        assert find_confirmed_secrets(f"é {write(KEYS[kind])} end") == [
            (kind, write(KEYS[kind]))
        ]
        for broken in (
            KEYS[kind][:-1],
            KEYS[kind] + b"\0",
            PUBLIC_KEY,
            random_bytes(200),
        ):
            assert find_confirmed_secrets(write(broken)) == []


def test_tokens_need_a_header_that_fits_the_signature():
    signed = token({"alg": "HS256"}, 32)
    assert find_confirmed_secrets(f"Bearer {signed}.") == [("jwt", signed)]
    for header, size in (
        ({"alg": "HS256"}, 31),
        ({"alg": "other"}, 32),
        ({"alg": []}, 32),
        ({"typ": "JWT"}, 32),
    ):
        assert find_confirmed_secrets(token(header, size)) == []


def test_encoded_text_counts_only_if_it_holds_a_secret():
    hidden = b64(b64(encode_pem(KEYS["ec"]).encode()).encode())
    basic = f"Basic {b64(b'someone:made-up')}"
    assert find_confirmed_secrets(f"{hidden} {basic}") == [
        ("nested", hidden),
        ("basic", basic),
    ]
    assert (
        find_confirmed_secrets(
            f"Basic knowledge {b64(b'only an ordinary sentence of some length')}"
        )
        == []
    )


@settings(deadline=None, database=None)
@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 40),
    st.binary(max_size=6),
    st.integers(0, 600),
)
def test_damaged_keys_never_break_the_parser(key, at, damage, size):
    assert detect_private_key_kind(
        (key[:at] + damage + key[at + len(damage) :])[:size]
    ) in (None, *KEYS)


def test_odd_rows(spark):
    spelled = f"😀 TOKEN:token:abcdef toKen=abcdef Api_Key\" : '{'a' * 24} AKIA{'B' * 15} xAKIA{'B' * 16}"
    texts = [
        *EDGE_CASE_TEXTS,
        spelled,
        spelled,
        f"{generate_text(1, 200_000)} passwd=made-up",
    ]
    texts += ["eyJ" * 100_000, "token" + " " * 99_999]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, encode_pem(KEYS["rsa"])]),
        "secrets kind start",
    )
    rows = collect_by_id(find_secrets(docs))
    assert [list(map(tuple, rows[n].secrets)) for n in range(len(texts))] == [
        reference_spans(text) for text in texts
    ]
    assert [span.kind for span in rows[len(texts)].secrets] == ["rsa"]
    assert find_secrets(make_documents_df(spark, [])).count() == 0


def test_the_sample_documents(spark, sf_dir):
    rows = collect_by_id(secret_spans(spark, sf_dir))
    for doc_id, text in read_document_texts(sf_dir).items():
        spans = reference_spans(text)
        listed = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert list(rows[doc_id]) == [
            doc_id,
            *counts,
            hashlib.sha256(listed.encode()).hexdigest(),
            listed,
        ]
