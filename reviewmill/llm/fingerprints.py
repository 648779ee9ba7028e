"""Homomorphic fingerprints of a text's paragraphs, with built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2**32, in hex. So it
doesn't depend on the order of paragraphs, follows insertions and deletions without the rest of the text, and adds
up over documents.

The upper half of each 32-bit lane is pseudo-random and makes collisions infeasible. The lower half is +1 or -1, so
the sums there are a random projection of the paragraph counts, from which likeness is estimated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.frames import evaluate_once

LANES = 64

_MODULUS = 1 << 32
_LANES_PER_DIGEST = 32


def add_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint", lanes: int = LANES
) -> DataFrame:
    """Add the fingerprint of each whole text, without a shuffle.

    Paragraphs are the non-empty runs between line breaks, compared exactly and counted as often as they occur. Null
    and empty texts have none and get zeros. Time is linear in a text's length. Rows are independent, so repeated
    ones get equal fingerprints and an empty table stays empty. An existing column called ``name`` is replaced.
    """
    return docs.withColumn(name, fingerprint(F.col(text), lanes))


def fingerprint(text: Column, lanes: int = LANES) -> Column:
    """The fingerprint of a text, eight hex digits per lane."""
    if lanes <= 0 or lanes % _LANES_PER_DIGEST:
        raise ValueError(
            f"The number of lanes must be a positive multiple of {_LANES_PER_DIGEST}"
        )

    def add_paragraph(sums: Column, seed: Column) -> Column:
        parts = [
            F.sha2(F.concat(seed, F.lit(str(part))), 512)
            for part in range(lanes // _LANES_PER_DIGEST)
        ]
        vector = _parse_hex_lanes(F.concat(*parts), 4)
        return F.zip_with(
            sums, vector, lambda total, bits: total + bits * 65536 + (bits % 2 * 2 - 1)
        )

    paragraphs = F.array_remove(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "[\r\n]+"), ""
    )
    seeds = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256))
    return _format_hex_lanes(
        F.aggregate(
            seeds, F.array_repeat(F.lit(0), lanes).cast("array<long>"), add_paragraph
        )
    )


def merge_fingerprint_pair(whole: Column, part: Column) -> Column:
    """The fingerprint after adding the paragraphs whose fingerprint is ``part``."""
    return _format_hex_lanes(
        F.zip_with(
            _parse_hex_lanes(whole, 8),
            _parse_hex_lanes(part, 8),
            lambda left, right: left + right,
        )
    )


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint after removing the paragraphs whose fingerprint is ``part``."""
    return _format_hex_lanes(
        F.zip_with(
            _parse_hex_lanes(whole, 8),
            _parse_hex_lanes(part, 8),
            lambda left, right: left - right,
        )
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """An estimate, from 0 to 1, of the share of paragraphs that two texts have in common (Dice's coefficient).

    Its standard error is at most ``1 / sqrt(lanes)``. Equal fingerprints give exactly 1, and null gives null.
    """

    def projection(value: Column) -> Column:
        return F.transform(
            _parse_hex_lanes(value, 8), lambda lane: (lane + 32768) % 65536 - 32768
        )

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda total, term: total + term,
        )

    def dice(pair: Column) -> Column:
        shared = F.try_divide(
            2 * dot(pair[0], pair[1]), dot(pair[0], pair[0]) + dot(pair[1], pair[1])
        )
        return F.greatest(shared, F.lit(0.0))

    return F.when(first == second, 1.0).when(
        first != second,
        evaluate_once(F.array(projection(first), projection(second)), dice),
    )


def combine_fingerprints(
    docs: DataFrame, keys: Sequence[str], name: str = "fingerprint"
) -> DataFrame:
    """Per group, the fingerprint of all its paragraphs together: equal for two copies of a source, however split.

    Lanes are summed before the shuffle, so a group may be of any size. Null fingerprints are skipped.
    """
    lanes = docs.select(
        F.struct(*keys).alias("group"),
        F.posexplode(_parse_hex_lanes(F.col(name), 8)).alias("lane", "value"),
    )
    sums = lanes.groupBy("group", "lane").agg(
        (F.sum(F.col("value").cast("decimal(20)")) % _MODULUS).alias("value")
    )
    in_order = F.sort_array(F.collect_list(F.struct("lane", "value"))).value.cast(
        "array<long>"
    )
    return (
        sums.groupBy("group")
        .agg(_format_hex_lanes(in_order).alias(name))
        .select("group.*", name)
    )


def _parse_hex_lanes(digits: Column, width: int) -> Column:
    """The numbers that a string holds in ``width`` hex digits each. Bytes, unlike text, are indexed directly."""

    def numbers(raw: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(raw), F.lit(width))
        return F.transform(
            starts,
            lambda at: F.conv(F.substring(raw, at, width).cast("string"), 16, 10).cast(
                "long"
            ),
        )

    return evaluate_once(digits.cast("binary"), numbers)


def _format_hex_lanes(lanes: Column) -> Column:
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))
