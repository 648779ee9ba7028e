import hashlib
import itertools
import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.functions.identity import review_id
from reviewmill.functions.products import HEADPHONES, ProductFamily
from reviewmill.functions.text import clean_text, has_text, is_blank, tokens, word_count
from reviewmill.functions.times import utc_date, utc_timestamp


@pytest.fixture
def apply(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_local_dataframe(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


def test_review_id_is_sha256_of_ascii_json(spark):
    rng = random.Random(1)
    alphabet = [
        *map(chr, range(0x82)),
        "\\u00E9",
        "é",
        "ß",
        "\u2028",
        "\uffff",
        "電",
        "🎧",
        "\U0010ffff",
    ]

    def random_text():
        return rng.choice(
            [None, "", "plain", "".join(rng.choices(alphabet, k=rng.randrange(12)))]
        )

    rows = [
        (
            random_text(),
            random_text(),
            rng.choice([None, 0, -5, 2**63 - 1]),
            random_text(),
        )
        for _ in range(1500)
    ]
    rows += [("p", "u", 1, text) for text in [*alphabet, "🎧" * 20_000, "a\n" * 20_000]]
    df = create_local_dataframe(
        spark, rows, "product string, user string, time long, text string"
    )
    ids = [row[0] for row in df.select(review_id(*map(F.col, df.columns))).collect()]
    assert ids == [hashlib.sha256(json.dumps(row).encode()).hexdigest() for row in rows]


def test_clean_text_replaces_br_tags_collapses_whitespace_and_trims(apply):
    fragments = [
        "<br>",
        "<BR\t/>",
        "<br",
        "/>",
        ">",
        " ",
        "\n",
        "\v",
        "\N{NO-BREAK SPACE}",
        "a",
    ]
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in itertools.product(fragments, repeat=length)
    ]
    without_tags = [re.sub(r"(?ai)<br\s*/?>", " ", text) for text in texts]
    expected = [re.sub(r"(?a)\s+", " ", text).strip(" ") for text in without_tags]
    assert apply(clean_text, texts) == expected
    assert apply(has_text, texts) == [bool(text) for text in expected]


def test_null_text_is_unusable(apply):
    assert apply(clean_text, [None]) == [None]
    assert apply(has_text, [None]) == [False]


def test_text_functions_handle_very_long_inputs(apply):
    separators = " <br />" * 50_000
    assert apply(clean_text, [f"a{separators}b"]) == ["a b"]
    assert apply(has_text, [separators, f"{separators}b"]) == [False, True]
    assert apply(tokens, ["é𝐀" * 50_000]) == [["é𝐀" * 50_000]]


def test_word_count_splits_on_ascii_spaces_only(apply):
    assert apply(
        word_count, ["one", "Good, not great!", "a\N{NO-BREAK SPACE}b 🎧"]
    ) == [1, 3, 2]


def test_is_blank_matches_unicode_whitespace(apply):
    assert apply(
        is_blank, [None, "", " \t\n", "\N{EM SPACE}\N{NO-BREAK SPACE}\x85", " x"]
    ) == [True] * 4 + [False]


def test_tokens_are_runs_of_two_or_more_word_characters(apply):
    texts = [
        "Won't re-charge 2x",
        "a_b I x",
        "İyi ΟΔΟΣ x² ½½",
        "cafe\N{COMBINING ACUTE ACCENT}s 電池🎧ok",
        "",
    ]
    assert apply(tokens, texts) == [
        re.findall(r"\w\w+", text.lower()) for text in texts
    ]
    assert apply(tokens, [None]) == [[]]


def test_epoch_millis_are_converted_to_utc(apply):
    millis = [
        1_704_153_599_999,
        1_704_153_600_000,
        0,
        -1,
        None,
        253_402_300_800_000,
        -(2**63),
    ]
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999_000),
        datetime(2024, 1, 2),
        datetime(1970, 1, 1),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999_000))
    assert apply(utc_timestamp, millis, "long") == [*timestamps, None, None, None]
    assert apply(utc_date, millis, "long") == [
        *(timestamp.date() for timestamp in timestamps),
        None,
        None,
        None,
    ]
    assert apply(utc_date, [-62_135_596_800_000, 253_402_300_799_999], "long") == [
        date.min,
        date.max,
    ]


def test_category_requires_exact_match(apply):
    category_lists = [
        ["Audio", None, "Headphones & Earbuds"],
        None,
        [],
        [None],
        ["headphones & earbuds"],
        ["Headphones"],
    ]
    assert (
        apply(HEADPHONES.in_category, category_lists, "array<string>")
        == [True] + [False] * 5
    )


def test_title_terms_match_on_word_boundaries(apply):
    matching = [
        "Gaming HEADSET",
        "earphone_kit",
        "(on-ear)",
        "éearbudé",
        "İN-EAR",
        "head\N{LATIN SMALL LETTER LONG S}et",
    ]
    non_matching = [
        None,
        "",
        "Desk Speaker",
        "Headsets",
        "2earbuds",
        "in\N{EN DASH}ear",
        "\N{KELVIN SIGN}headset",
    ]
    assert apply(HEADPHONES.title_matches, matching + non_matching) == [True] * len(
        matching
    ) + [False] * len(non_matching)


def test_title_terms_are_matched_literally(apply):
    cables = ProductFamily("Cables", ("usb 3.0",))
    assert apply(cables.title_matches, ["USB 3.0 lead", "USB 320 lead"]) == [
        True,
        False,
    ]


def test_product_id_requires_full_match(apply):
    valid_ids = ["B0HEADSET1", "b0headset1", "B0HEAD\N{KELVIN SIGN}IT1"]
    invalid_ids = [
        None,
        "",
        "X0HEADSET1",
        "B0HEADSET",
        "B0HEADSET12",
        "B0HEAD_ET1",
        "B0HEADSET1\n",
        "B0HEADSETé",
    ]
    assert apply(HEADPHONES.standard_id, valid_ids + invalid_ids) == [True] * len(
        valid_ids
    ) + [False] * len(invalid_ids)
