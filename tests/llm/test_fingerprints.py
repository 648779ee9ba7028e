import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.fingerprints import (
    add_fingerprints,
    combine_fingerprints,
    delete,
    fingerprint,
    merge_fingerprint_pair,
    estimate_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lanes = np.zeros(64, np.int64)
    for paragraph in re.findall("[^\r\n]+", text or ""):
        seed = hashlib.sha256(paragraph.encode()).hexdigest()
        lane_hashes = np.frombuffer(
            b"".join(
                hashlib.sha512(f"{seed}{part}".encode()).digest() for part in (0, 1)
            ),
            ">u2",
        )
        lanes += lane_hashes.astype(np.int64) * 65536 + np.where(lane_hashes % 2, 1, -1)
    return "".join(f"{lane:08x}" for lane in lanes % 2**32)


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_paragraphs(0, 5000),
        generate_text(1, 100_000),
        "again\r\n" * 300,
    ]
    result_df = add_fingerprints(
        with_conflicting_columns(make_documents_df(spark, texts), "fingerprint lane")
    )
    assert [row.fingerprint for _, row in sorted(collect_by_id(result_df).items())] == [
        reference_fingerprint(text) for text in texts
    ]
    assert not uses_python_udf(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
    assert add_fingerprints(make_documents_df(spark, [])).count() == 0


def test_fingerprint_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    texts_by_name = {
        "ab": "a\nb",
        "ba": "b\n\na\n",
        "aab": "a\na\nb",
        "a": "a",
        "b": "b",
    }
    fingerprints_df = spark.range(1).select(
        *(
            fingerprint(F.lit(text), 32).alias(name)
            for name, text in texts_by_name.items()
        )
    )
    document_fp = F.col("ab")
    paragraph_fp = F.col("a")
    row = fingerprints_df.withColumns(
        {
            "more": merge_fingerprint_pair(document_fp, paragraph_fp),
            "less": delete(document_fp, paragraph_fp),
        }
    ).first()
    assert (
        row.ab == row.ba != row.aab
        and row.more == row.aab
        and row.less == row.b
        and len(row.a) == 256
    )


def test_similarity_estimates_paragraph_overlap(spark):
    pairs = [
        (overlap, make_paragraphs(0, 40), make_paragraphs(40 - overlap, 80 - overlap))
        for overlap in (0, 10, 20, 30, 40)
    ]
    pairs_df = create_local_dataframe(
        spark,
        [*pairs, (40, None, ""), (0, "a", None)],
        "common long, one string, other string",
    )
    similarity_col = estimate_similarity(
        fingerprint(F.col("one"), 512), fingerprint(F.col("other"), 512)
    )
    for overlap, similarity in pairs_df.select("common", similarity_col).collect():
        assert (
            similarity == pytest.approx(overlap / 40, abs=0.1)
            and 0 <= similarity <= 1
            and (similarity == 1) == (overlap == 40)
        )


def test_group_fingerprint_matches_concatenated_text(spark):
    texts = [make_paragraphs(i, 2 * i) for i in range(20)]
    docs_df = add_fingerprints(make_documents_df(spark, texts)).withColumn(
        "lane", F.when(F.col("doc_id") < 15, "large")
    )
    expected = {
        "large": reference_fingerprint("\n".join(texts[:15])),
        None: reference_fingerprint("\n".join(texts[15:])),
    }
    assert dict(combine_fingerprints(docs_df, ["lane"]).collect()) == expected
