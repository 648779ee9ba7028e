"""Stable review ids and seeded hashes for deterministic ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
SEEDED_HASH_BITS = 63

_ASCII_JSON = {"writeNonAsciiCharacterAsCodePoint": "true"}
_DELETE = "\x7f"


def review_id(product: Column, user: Column, timestamp: Column, text: Column) -> Column:
    r"""Return the SHA-256 of the four key fields serialized as an ASCII JSON array: ``["B0A", null, 5, "caf\u00e9"]``.

    Ids are persisted and sent to annotators, so the serialization must keep matching Python's ``json.dumps``.
    Spark's ``to_json`` differs: it omits spaces, uses uppercase hex escapes and does not escape the DEL character.
    """
    items = [
        F.btrim(F.to_json(F.array(field), _ASCII_JSON), F.lit("[]"))
        for field in (product, user, timestamp, text)
    ]
    payload = F.concat(F.lit("["), F.concat_ws(", ", *items), F.lit("]"))
    return F.sha2(
        F.when(
            payload.contains(r"\u") | payload.contains(_DELETE),
            _normalize_json_escapes(payload),
        ).otherwise(payload),
        256,
    )


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Return a deterministic, uniformly distributed non-negative hash. Different salts give independent values.

    Unlike ``rand``, the result is unaffected by partitioning and task retries.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}/{seed}"), key), 64 - SEEDED_HASH_BITS
    )


def _normalize_json_escapes(json: Column) -> Column:
    def lowercase_escape(segment: Column) -> Column:
        return F.when(
            segment.startswith(r"\u"), F.translate(segment, "ABCDEF", "abcdef")
        ).otherwise(segment)

    # Each segment is a Unicode escape, another escape sequence, or the literal text between escapes.
    segments = F.regexp_extract_all(json, F.lit(r"\\u.{4}|\\.|[^\\]+"), 0)
    return F.replace(
        F.array_join(F.transform(segments, lowercase_escape), ""),
        F.lit(_DELETE),
        F.lit(r"\u007f"),
    )
