"""All numbers and addresses in this module are synthetic test data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from reviewmill.llm.feistel import FeistelCipher
from reviewmill.llm.pii import pseudonymize, pseudonymized_text, restored_text
from reviewmill.llm.queries import pii_pseudonyms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    read_document_texts,
    with_conflicting_columns,
)

TEST_KEY = "a key made up for the tests"

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "+1 (212) 555-0187": "phone",
    "212.555.0187": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Jo.Doe+7@mail3.example.com": "email",
    "jo.doe+7@mail3.example.com": "email",
}
PII_NEAR_MISSES = """4111111111111112 1111111111111117 GB83WEST12345698765432 666-05-1120 000-05-1120 078-00-1120
    112-555-0187 192.0.2.256 1.2.3.4.5 1983-02-29 1984-13-01 1850-01-01 0.4111111111111111 x4111111111111111 2.0 a@b"""


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(number)))
    ]
    return sum(term // 10 + term % 10 for term in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = collect_by_id(
        pseudonymize(
            make_documents_df(
                spark, [f"See ({value}), or {value}." for value in PII_SAMPLES]
            ),
            TEST_KEY,
        )
    )
    for row, kind in zip(
        map(rows.get, range(len(PII_SAMPLES))), PII_SAMPLES.values(), strict=True
    ):
        assert [finding.kind for finding in row.pii] == [kind, kind]
        assert row.text == f"See ({row.pii[0].pseudonym}), or {row.pii[0].pseudonym}."
    return {
        value: rows[doc_id].pii[0].pseudonym for doc_id, value in enumerate(PII_SAMPLES)
    }


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        if PII_SAMPLES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert max(map(int, pseudonyms["192.0.2.44"].split("."))) <= 255


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == digits(pseudonyms["4111 1111 1111 1111"])
    assert digits(pseudonyms["+1 (212) 555-0187"]) == "1" + digits(
        pseudonyms["212.555.0187"]
    )
    assert (
        pseudonyms["Jo.Doe+7@mail3.example.com"].lower()
        == pseudonyms["jo.doe+7@mail3.example.com"]
    )
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{pseudonym_date:%d.%m.%Y}",
        f"{pseudonym_date:%m/%d/%Y}",
    )


def test_nanp_phone_pseudonyms_are_consistent_and_reversible_for_any_format_or_prefix(
    spark,
):
    phone_numbers = [
        f"{area}{exchange}{line:04}"
        for area in (212, "017")
        for exchange in (555, 155)
        for line in range(5)
    ]
    texts = [
        f"+1 ({n[:3]}) {n[3:6]}-{n[6:]} or +1 {n[:2]} {n[2:6]} {n[6:]} or +1{n}"
        for n in phone_numbers
    ]
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, texts), TEST_KEY, ["phone"]
    )
    rows = collect_by_id(
        pseudonymized_df.withColumn(
            "restored", restored_text(F.col("text"), TEST_KEY, ["phone"])
        )
    )
    for doc_id, text in enumerate(texts):
        first, second, third = (
            digits(finding.pseudonym) for finding in rows[doc_id].pii
        )
        assert (
            first == second == third != f"1{phone_numbers[doc_id]}"
            and rows[doc_id].restored == text
        )


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    domain_df = spark.range(3 * 7 * 10).select(
        F.expr("array(id % 3 + 5, id DIV 3 % 7, id DIV 21)").alias("plain")
    )
    bounds = F.lit([5, 0, 0]), F.lit([7, 6, 9])
    rows = domain_df.select(
        "plain",
        *(FeistelCipher(key).permute(F.col("plain"), *bounds, "t") for key in "ab"),
    ).collect()
    assert (
        sorted(row[0] for row in rows)
        == sorted(row[1] for row in rows)
        == sorted(row[2] for row in rows)
    )
    assert sum(row[1] in (row[0], row[2]) for row in rows) < 10


def test_pseudonymization_preserves_non_pii_and_is_reversible(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        PII_NEAR_MISSES,
        "1" * 100_000,
        "a." * 50_000 + "@",
        "@" * 1000,
    ]
    pii_texts = [
        " , ".join(PII_SAMPLES),
        f"{generate_text(1, 100_000)} 192.0.2.44",
        "2001-09-30T08:00:00",
        "josé@example.org",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, non_pii_texts + pii_texts), "pii kind pseudonym digits"
    )
    pseudonymized_df = pseudonymize(docs_df, TEST_KEY)
    assert (
        pseudonymized_df.columns == docs_df.columns
        and not uses_python_udf(pseudonymized_df)
        and "Exchange" not in get_executed_plan(pseudonymized_df)
    )
    rows = collect_by_id(
        pseudonymized_df.withColumn("restored", restored_text(F.col("text"), TEST_KEY))
    )
    for doc_id, text in enumerate(non_pii_texts + pii_texts):
        assert rows[doc_id].restored == text and rows[doc_id].kind == "mine"
        assert (
            (rows[doc_id].text == text)
            == (rows[doc_id].pii == [])
            == (doc_id < len(non_pii_texts))
        )
    assert pseudonymize(make_documents_df(spark, []), TEST_KEY).count() == 0


def test_pseudonymization_filters_by_kind_and_requires_key(spark):
    docs_df = make_documents_df(spark, ["1984-02-29 192.0.2.44"])
    text = docs_df.select(pseudonymized_text(F.col("text"), TEST_KEY, ["ip"])).first()[
        0
    ]
    assert text.startswith("1984-02-29 ") and not text.endswith("192.0.2.44")
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs_df, "")


def test_replaces_all_pii_in_sample_documents(spark, sf_dir):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    rows = collect_by_id(pii_pseudonyms(spark, sf_dir))
    for doc_id, text in read_document_texts(sf_dir).items():
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert rows[doc_id].n_pii == len(pii_values) and not any(
            value in rows[doc_id].text for value in pii_values
        )
        assert pii_pattern.sub("", rows[doc_id].text) == pii_pattern.sub("", text)
    assert any(row.n_pii for row in rows.values())
