"""End-to-end CLI tests. The toxic text, email address, password, URLs and key are all synthetic."""

import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.bpe import resolve_tokenizer_path
from reviewmill.llm.cli import main
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI job on a directory under ``tmp_path``, writing its output to a directory named after the job."""

    def run_job(job, input_dir, *options):
        main(
            [
                job,
                "--input",
                f"{tmp_path}/{input_dir}",
                "--output",
                f"{tmp_path}/{job}",
                *map(str, options),
            ]
        )
        return (
            None if job.startswith("train") else spark.read.parquet(f"{tmp_path}/{job}")
        )

    return run_job


def test_pipeline_converts_raw_documents_to_packed_sequences(spark, tmp_path, run):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        "you stupid worthless idiot",
        "write to jo@example.org",
        None,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/raw")
    create_local_dataframe(
        spark, [(0, 0), (2, 1)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels")
    (tmp_path / "key").write_text("a key made up for the test\n")
    tokenizer_args = "--tokenizer", resolve_tokenizer_path("byte_bpe_50k.json")

    run("train-toxicity", "raw", "--labels", tmp_path / "labels")
    assert collect_by_id(
        run("drop-toxic", "raw", "--model", tmp_path / "train-toxicity")
    ).keys() == {0, 1, 3, 4}
    assert collect_by_id(run("drop-near-duplicates", "drop-toxic")).keys() == {0, 3, 4}
    pseudonymized = collect_by_id(
        run("pseudonymize", "drop-near-duplicates", "--key-file", tmp_path / "key")
    )
    assert [finding.kind for finding in pseudonymized[3].pii] == ["email"]
    num_tokens = sum(
        len(row.ids) + 1
        for row in run("encode", "pseudonymize", *tokenizer_args).collect()
    )
    assert (
        run("pack", "pseudonymize", *tokenizer_args, "--end-id", 50256).first().n_tokens
        == num_tokens
    )
    decoded = run("decode", "pack", *tokenizer_args).first().decoded
    assert {*decoded.split("<|endoftext|>")} == {
        row.text or "" for row in pseudonymized.values()
    }


def test_jobs_add_perplexity_fingerprint_and_secrets_columns(spark, tmp_path, run):
    make_documents_df(spark, ["a b c d"] * 5).write.parquet(f"{tmp_path}/trusted")
    make_documents_df(
        spark, ["a b\nc d", "c d\na b", "password=made-up"]
    ).write.parquet(f"{tmp_path}/raw")
    run("train-language-model", "trusted", "--order", 2)
    scores = collect_by_id(
        run("perplexity", "raw", "--model", tmp_path / "train-language-model")
    )
    assert scores[0].perplexity < scores[1].perplexity < scores[2].perplexity
    run("fingerprint", "raw")
    rows = collect_by_id(run("find-secrets", "fingerprint"))
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [len(rows[doc_id].secrets) for doc_id in range(3)] == [0, 0, 1]


def test_url_classification_matches_labels(spark, tmp_path, run):
    urls = [
        ("http://example.org/", False),
        ("http://9-9-9.example.net/1/2/3?a=1", True),
    ] * 3
    create_local_dataframe(spark, urls, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/urls"
    )
    predictions = run("judge-urls", "urls", "--labels", tmp_path / "urls").collect()
    assert {(row.blocked, row.verdict) for row in predictions} == {
        (False, "allow"),
        (True, "block"),
    }


def test_search_finds_nearest_neighbours_in_saved_index(spark, tmp_path, run):
    spark.range(1, 5).selectExpr(
        "id AS vec_id", "array(1D, id) AS embedding"
    ).write.parquet(f"{tmp_path}/vectors")
    run("index", "vectors")
    neighbours_df = run(
        "search", "vectors", "--index", tmp_path / "index", "--neighbours", 1
    )
    assert dict(neighbours_df.select("query_id", "vec_id").collect()) == {
        1: 4,
        2: 4,
        3: 4,
        4: 3,
    }
