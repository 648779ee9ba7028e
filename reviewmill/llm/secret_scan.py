"""Secret scanning for text columns, with no shuffle.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a password, secret, token or API key),
``access`` (a cloud access key id) and ``hex`` (24 or more hex digits). Other base64 and hex strings are only
candidates. They are decoded, and reported if they pass structural validation:

- ``rsa``, ``dsa``, ``ec``, ``pkcs``, ``openssh``: a PEM or bare private key with consistent nested length fields;
- ``jwt``: a signed token with a consistent header, claims and signature;
- ``basic``: an HTTP Basic credential that decodes to a username and password;
- ``nested``: encoded text that itself contains a secret.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.frames import configure_workers, sanitize_text
from reviewmill.llm.key_formats import (
    decode_base64,
    is_signed_jwt,
    detect_private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")

_CREDENTIAL_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?:{_CREDENTIAL_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_PEM_PRIVATE_KEY = re.compile(
    r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----"
)
_LINE_BREAK = re.compile(r"\s|\\[rn]")
_JWT = re.compile(r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]+", re.ASCII)
_BASIC_AUTH = re.compile(r"\bBasic ([A-Za-z0-9+/]{6,}={0,2})")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]+:[!-~]{3,}")
_ENCODED = re.compile("[A-Za-z0-9+/_-]{24,}={0,2}")
_HEX_BYTES = re.compile("(?:0x)?((?:[0-9A-Fa-f]{2})++)")
_MAX_DECODE_DEPTH = 3

# Every finding contains one of these, and Arrow's regex engine filters out most texts much faster than Python.
_PREFILTER_PATTERN = (
    f"(?i:{_CREDENTIAL_KEYWORDS})|AKIA|Basic |-----BEGIN|[A-Za-z0-9+/_-]{{24}}"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "secrets"
) -> DataFrame:
    """Add an array column with each secret's ``kind``, ``start`` and exclusive ``end`` (code point offsets).

    Spans are sorted by start, with ties in ``PATTERN_KINDS`` order followed by the validated kinds. Spans of
    different kinds may overlap. Null and empty texts yield no spans, and long texts are not truncated. Rows are
    processed independently, so duplicates get identical spans and empty input gives empty output. An existing
    ``output_col`` is overwritten.
    """
    configure_workers(docs_df.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def secret_spans(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            spans[row] = scan_text(texts[row].as_py())
        return pa.array(spans, _SPANS_TYPE)

    return docs_df.withColumn(output_col, secret_spans(sanitize_text(text_col)))


def scan_text(text: str, max_depth: int = _MAX_DECODE_DEPTH) -> list[Span]:
    """Return the secret spans in a text, decoding up to ``max_depth`` nested encodings."""
    spans = [
        Span("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    ]
    spans += [Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text)]
    spans += [Span("hex", *match.span()) for match in _HEX.finditer(text)]
    return sorted(
        [*spans, *_find_validated_spans(text, max_depth)], key=lambda span: span.start
    )


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    # Mark validated spans so that their substrings aren't reported again.
    covered = bytearray(len(text))
    detectors = (
        (
            _PEM_PRIVATE_KEY,
            lambda match: detect_private_key_kind(
                decode_base64(_LINE_BREAK.sub("", match[2]))
            ),
        ),
        (_JWT, lambda match: is_signed_jwt(match[0]) and "jwt"),
        (
            _BASIC_AUTH,
            lambda match: _USER_AND_PASSWORD.fullmatch(decode_base64(match[1]))
            and "basic",
        ),
        (
            _ENCODED,
            lambda match: max_depth and _detect_encoded_kind(match[0], max_depth),
        ),
    )
    for pattern, detect_kind in detectors:
        for match in pattern.finditer(text):
            start, end = match.span()
            if not covered[end - 1] and (kind := detect_kind(match)):
                covered[start:end] = b"\1" * (end - start)
                yield Span(kind, start, end)


def _detect_encoded_kind(candidate: str, max_depth: int) -> str | None:
    hex_match = _HEX_BYTES.fullmatch(candidate)
    data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(candidate)
    if kind := detect_private_key_kind(data):
        return kind
    try:
        nested_spans = scan_text(data.decode(), max_depth - 1)
    except UnicodeDecodeError:
        return None
    return "nested" if any(span.kind != "hex" for span in nested_spans) else None
