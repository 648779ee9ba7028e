import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reviewmill.bounded import create_local_dataframe
from reviewmill.errors import MissingColumnsError
from reviewmill.operators.ingest import select_products
from reviewmill.plans.ingest import ingest, ingest_shards
from reviewmill.plans.inspection import inspect
from reviewmill.queries import ingestion
from reviewmill.queries.ingestion_sql import INGESTED_REVIEWS
from reviewmill.schemas import (
    CANONICAL_REVIEW_SCHEMA,
    PRODUCT_SCHEMA,
    RAW_REVIEW_SCHEMA,
    select_fields,
)
from reviewmill.sources.shards import audit_shards, read_shards
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    HEADPHONE_PRODUCT_ID,
    make_df,
    make_product,
    make_raw_review,
    write_file,
)

SHARD_SCHEMA = "shard_path string, content binary"


@pytest.fixture
def catalogue(tmp_path):
    return write_file(
        tmp_path / "catalogue.parquet", [make_product(), make_product()], PRODUCT_SCHEMA
    )


def make_reviews_table(num_rows=3):
    return pa.Table.from_pylist(
        [make_raw_review(user_id=f"u{n}") for n in range(num_rows)],
        to_arrow_schema(RAW_REVIEW_SCHEMA),
    )


def to_parquet_bytes(table, **options):
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def shards():
    """Return synthetic shards by file name. All but the first three are deliberately invalid or misnamed."""
    table = make_reviews_table()
    valid_bytes = to_parquet_bytes(table, row_group_size=2)
    reordered_table = table.select(table.column_names[::-1]).append_column(
        "images", pa.array([[{"url": "a"}]] * 3)
    )
    return {
        "whole.parquet": valid_bytes,
        "rearranged.parquet": to_parquet_bytes(
            reordered_table.set_column(
                3, "user_id", table["user_id"].cast(pa.large_string())
            )
        ),
        "no_rows.parquet": to_parquet_bytes(table.slice(0, 0)),
        "unfinished.parquet.part": valid_bytes,
        "bad_pages.parquet": valid_bytes[:4] + b"\xff" * 60 + valid_bytes[64:],
        "bad_text.parquet": to_parquet_bytes(table, compression="none").replace(
            b"Works", b"\xff\xfe\xff\xfe\xff"
        ),
        "lacking.parquet": to_parquet_bytes(table.drop_columns(["title", "rating"])),
        "mistyped.parquet": to_parquet_bytes(
            table.set_column(0, "rating", pa.array(["5"] * 3))
        ),
        "missing.parquet": None,
        "empty.parquet": b"",
        "cut_off.parquet": valid_bytes[:-20],
        "bad_footer.parquet": valid_bytes[:-900] + b"\xff" * 892 + valid_bytes[-8:],
        "error_page.parquet": b"<html>Try again later</html>",
    }


def test_product_filters_must_all_match_on_same_row(spark):
    rows = [
        make_product(title="Desk Calendar"),
        make_product(categories=["Office"]),
        make_product(parent_asin="b0headset1"),
    ]
    assert_same_rows(
        select_products(make_df(spark, rows, PRODUCT_SCHEMA)), [("b0headset1",)]
    )


def test_ingest_reads_globs_keeps_duplicates_and_is_idempotent(
    spark, tmp_path, catalogue
):
    write_file(
        tmp_path / "raw files/1.parquet",
        [make_raw_review(), make_raw_review(parent_asin="B0SPEAKER1")],
        RAW_REVIEW_SCHEMA,
    )
    write_file(
        tmp_path / "raw files/2.parquet",
        [make_raw_review(), make_raw_review(parent_asin=None)],
        RAW_REVIEW_SCHEMA,
    )
    write_file(tmp_path / "raw files/3.parquet", [], RAW_REVIEW_SCHEMA)
    for _ in range(2):
        published_df = ingest(
            spark, catalogue, f"{tmp_path}/raw files/*.parquet", f"{tmp_path}/out"
        )
        assert [row.product_id for row in published_df.collect()] == [
            HEADPHONE_PRODUCT_ID
        ] * 2
    assert spark.read.parquet(f"{tmp_path}/out").schema == CANONICAL_REVIEW_SCHEMA


def test_ingest_fails_if_any_file_is_missing_a_column(spark, tmp_path, catalogue):
    write_file(tmp_path / "raw/1.parquet", [make_raw_review()], RAW_REVIEW_SCHEMA)
    write_file(
        tmp_path / "raw/2.parquet",
        [make_raw_review()],
        select_fields(RAW_REVIEW_SCHEMA, *RAW_REVIEW_SCHEMA.names[1:]),
    )
    with pytest.raises(MissingColumnsError, match=r"2\.parquet: rating"):
        ingest(spark, catalogue, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert not list(tmp_path.glob("out*"))


def test_audit_checks_only_parquet_footers(spark, shards):
    audit = {
        row.shard_path: row
        for row in audit_shards(
            create_local_dataframe(spark, shards.items(), SHARD_SCHEMA)
        ).collect()
    }
    assert [name for name in shards if not audit[name].readable] == list(shards)[-5:]
    assert audit["whole.parquet"][1:] == (len(shards["whole.parquet"]), True, 3, 2, [])
    assert audit["lacking.parquet"].missing_columns == ["rating", "title"]
    assert audit["no_rows.parquet"].num_rows == 0
    assert audit["missing.parquet"][1:] == (None, False, None, None, None)
    assert audit["empty.parquet"][1:] == (0, False, None, None, None)


def test_audit_results_match_for_file_and_table_sources(spark, shards, tmp_path):
    shard_dir = tmp_path / "100% of the #files"
    shard_dir.mkdir()
    for name, content in shards.items():
        if content is not None:
            (shard_dir / name).write_bytes(content)
    file_audit_df = audit_shards(
        read_shards(spark, [str(shard_dir), str(shard_dir / "missing.parquet")])
    )
    table_audit_df = audit_shards(
        create_local_dataframe(spark, shards.items(), SHARD_SCHEMA)
    )
    assert_same_rows(
        file_audit_df.drop("shard_path"), table_audit_df.drop("shard_path")
    )


@pytest.fixture(scope="module")
def long_shard():
    """Return a synthetic shard with several row groups and a copy with the last row group corrupted."""
    valid_bytes = to_parquet_bytes(
        make_reviews_table(25_000),
        row_group_size=4000,
        compression="none",
        write_statistics=False,
    )
    return valid_bytes, valid_bytes.replace(b"u24999", b"\xff" * 6)


def test_large_shards_are_ingested_atomically_even_with_duplicate_paths(
    spark, tmp_path, catalogue, long_shard
):
    shards_df = create_local_dataframe(
        spark, [("long.parquet", content) for content in long_shard], SHARD_SCHEMA
    )
    for expected_reused in (0, 1):
        result = ingest_shards(spark, catalogue, shards_df, f"{tmp_path}/out")
        assert result.reviews.selectExpr(
            "count(*)", "count(DISTINCT review_id)"
        ).first() == (25_000, 25_000)
        assert (result.shards_used, result.shards_reused) == (1, expected_reused)


def test_files_are_verified_by_row_group_and_scanned_in_place(
    spark, tmp_path, catalogue, shards, long_shard
):
    shard_dir = tmp_path / "100% of the #files"
    shard_dir.mkdir()
    extra_shards = {
        "a+b [1].parquet": long_shard[0],
        "bad_end.parquet": long_shard[1],
        "brotli.parquet": to_parquet_bytes(make_reviews_table(), compression="brotli"),
        "two_titles.parquet": to_parquet_bytes(
            make_reviews_table().append_column("Title", [["a"] * 3])
        ),
    }
    for name, content in (shards | extra_shards).items():
        (shard_dir / name).write_bytes(content or b"")
    result = ingest_shards(spark, catalogue, str(shard_dir), f"{tmp_path}/out")
    row_counts = {
        "whole.parquet": 3,
        "rearranged.parquet": 3,
        "a+b [1].parquet": 25_000,
    }
    assert_same_rows(
        result.reviews.groupBy("shard_path").count(),
        [(f"file:{shard_dir}/{n}", row_counts[n]) for n in row_counts],
    )
    reasons = dict(result.quarantine.collect())
    assert reasons[f"file:{shard_dir}/bad_end.parquet"].startswith("Row group 6")
    assert (result.shards_used, len(reasons)) == (4, len(shards))
    assert (
        spark.read.parquet(f"{tmp_path}/out.verified/*").count() == result.shards_found
    )


def test_output_is_empty_without_valid_shards(spark, tmp_path, catalogue):
    result = ingest_shards(
        spark, catalogue, f"{tmp_path}/missing.parquet", f"{tmp_path}/out"
    )
    assert (result.reviews.count(), result.quarantine.count()) == (0, 1)


def test_invalid_shards_are_quarantined_with_reasons(
    spark, tmp_path, catalogue, shards
):
    result = ingest_shards(
        spark,
        catalogue,
        create_local_dataframe(spark, shards.items(), SHARD_SCHEMA),
        f"{tmp_path}/out",
    )
    assert_same_rows(
        result.reviews.select("shard_path"),
        [("whole.parquet",), ("rearranged.parquet",)] * 3,
    )
    reasons = dict(result.quarantine.collect())
    assert reasons.keys() == set(list(shards)[3:]) and all(reasons.values())
    assert (result.shards_found, result.shards_used, result.shards_reused) == (
        len(shards),
        3,
        0,
    )


def test_rerun_verifies_only_new_and_modified_files(spark, tmp_path, catalogue):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "1.parquet").write_bytes(to_parquet_bytes(make_reviews_table(1)))
    (download_dir / "2.parquet").write_bytes(b"")
    paths = [f"{download_dir}/{i}.parquet" for i in (1, 2, 3)]
    initial_result = ingest_shards(spark, catalogue, paths, f"{tmp_path}/out")
    assert (
        initial_result.shards_found,
        initial_result.shards_used,
        initial_result.reviews.count(),
    ) == (3, 1, 1)

    (download_dir / "2.parquet").write_bytes(to_parquet_bytes(make_reviews_table(2)))
    for expected_reused in (1, 2):
        rerun_result = ingest_shards(spark, catalogue, paths, f"{tmp_path}/out")
        assert (
            rerun_result.shards_used,
            rerun_result.shards_reused,
            rerun_result.reviews.count(),
        ) == (2, expected_reused, 3)
        assert [row.shard_path for row in rerun_result.quarantine.collect()] == paths[
            2:
        ]

    directory_result = ingest_shards(
        spark, catalogue, str(download_dir), f"{tmp_path}/out"
    )
    assert (
        directory_result.shards_found,
        directory_result.shards_reused,
        directory_result.reviews.count(),
    ) == (2, 2, 3)

    (download_dir / "1.parquet").write_bytes(to_parquet_bytes(make_reviews_table(40)))
    modified_result = ingest_shards(
        spark, catalogue, str(download_dir), f"{tmp_path}/out"
    )
    assert (modified_result.shards_reused, modified_result.reviews.count()) == (1, 42)


def test_sample_shard_ingest_matches_sequential_pyarrow_read(spark, sf_dir, tmp_path):
    row_counts, rows = [], []
    for shard in pq.read_table(f"{sf_dir}/review_shards.parquet").to_pylist():
        try:
            table = pq.ParquetFile(io.BytesIO(shard["content"])).read()
        except (pa.ArrowException, OSError):
            row_counts.append((shard["shard_path"], None))
            continue
        row_counts.append((shard["shard_path"], len(table)))
        if shard["shard_path"].endswith(".parquet") and set(
            RAW_REVIEW_SCHEMA.names
        ) <= set(table.column_names):
            rows += table.to_pylist()
    assert_same_rows(
        ingestion.shard_readability_audit(spark, sf_dir).select(
            "shard_path", "num_rows"
        ),
        row_counts,
    )

    write_file(tmp_path / "raw_reviews.parquet", rows, RAW_REVIEW_SCHEMA)
    (tmp_path / "product_meta.parquet").symlink_to(f"{sf_dir}/product_meta.parquet")
    assert_matches_sql(
        ingestion.ingest_from_shards(spark, sf_dir).drop("shard_path"),
        tmp_path,
        INGESTED_REVIEWS,
    )


def test_inspection_totals_include_only_data_files(spark, tmp_path):
    files = [tmp_path / "1.parquet", tmp_path / "2.parquet"]
    for file in files:
        write_file(file, [make_product()] * 5, PRODUCT_SCHEMA, row_group_size=2)
    (tmp_path / "_SUCCESS").write_text("done")
    inspection = inspect(spark, str(tmp_path))
    totals = (10, 2, 6, sum(file.stat().st_size for file in files) / 2**20)
    fields = [
        (1, "parent_asin", "string"),
        (2, "title", "string"),
        (3, "categories", "array<string>"),
    ]
    assert_same_rows(inspection.columns, [field + totals for field in fields])
    assert len(inspection.head) == 5


def test_inspection_lists_columns_of_empty_dataset(spark, tmp_path):
    inspection = inspect(
        spark, write_file(tmp_path / "empty.parquet", [], PRODUCT_SCHEMA)
    )
    assert [row.total_rows for row in inspection.columns.collect()] == [0, 0, 0]
    assert inspection.head == []


def test_sample_store_inspection_matches_parquet_footer(spark, sf_dir):
    path = Path(sf_dir, "ingested_reviews.parquet")
    footer = pq.read_metadata(path)
    rows = sorted(ingestion.inspect_dataset(spark, sf_dir).collect())
    assert [row.column_name for row in rows] == footer.schema.names
    assert {row[3:] for row in rows} == {
        (footer.num_rows, 1, footer.num_row_groups, path.stat().st_size / 2**20)
    }
