"""Test stream recovery: split each input into three files, stop after two, and replay a micro-batch on restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewmill.bounded import create_local_dataframe
from reviewmill.plans.scoring import publish_model
from reviewmill.queries import ingestion_sql, streams_sql
from reviewmill.queries.tables import load_current_rules, table_path
from reviewmill.schemas import (
    ANNOTATION_SHEET_SCHEMA,
    METADATA_SHEET_SCHEMA,
    REVIEW_UPDATE_SCHEMA,
    select_fields,
)
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.streaming import rows, tables
from reviewmill.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql
from tests.rows import make_review, make_sheet_row, with_sheet_id, write_file

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Backdated modification time for the last file, simulating a copy from an archive.
OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_in_pieces(odd_dir, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(start_stream, *table_names):
        def write_input_batch(batch_index):
            for table_index, name in enumerate(table_names):
                # Rotate the split order per table so that matching rows arrive in different micro-batches.
                split_index = (batch_index + table_index) % 3
                source_table = pq.read_table(table_path(odd_dir, name))
                (tmp_path / name).mkdir(exist_ok=True)
                file_path = tmp_path / name / f"{split_index}.parquet"
                pq.write_table(
                    source_table.take(list(range(split_index, len(source_table), 3))),
                    file_path,
                )
                if batch_index == 2:
                    os.utime(file_path, (OLD_TIMESTAMP, OLD_TIMESTAMP))

        input_dirs = [str(tmp_path / name) for name in table_names]
        write_input_batch(0)
        write_input_batch(1)
        start_stream(*input_dirs).awaitTermination()
        # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "output/_checkpoint/commits" / commit_file).unlink()
        write_input_batch(2)
        start_stream(*input_dirs).awaitTermination()

    return run


def test_ingest(spark, odd_dir, output, run_in_pieces):
    products_path = table_path(odd_dir, "product_meta")
    run_in_pieces(
        lambda input_dir: rows.start_ingest_stream(
            spark, products_path, input_dir, output, pace=ONE_FILE_PER_BATCH
        ),
        "raw_reviews",
    )
    assert_matches_sql(
        spark.read.parquet(output), odd_dir, ingestion_sql.INGESTED_REVIEWS
    )


def test_labeling(spark, odd_dir, output, run_in_pieces):
    rules = load_current_rules(spark, odd_dir)
    run_in_pieces(
        lambda input_dir: rows.start_labeling_stream(
            spark, input_dir, output, rules, ONE_FILE_PER_BATCH
        ),
        "review_updates",
    )
    assert_matches_sql(spark.read.parquet(output), odd_dir, streams_sql.LABELED_UPDATES)


def test_scoring_keeps_original_model_after_new_model_is_published(
    spark, odd_dir, output, run_in_pieces, tmp_path
):
    model_path = str(tmp_path / "model")
    training_labels = iter(["first", "second"])

    def start_stream(input_dir):
        training_df = create_local_dataframe(
            spark,
            [("text", next(training_labels))],
            "cleaned_review_text string, weak_label string",
        )
        publish_model(spark, training_df, model_path)
        return rows.start_scoring_stream(
            spark, input_dir, model_path, output, ONE_FILE_PER_BATCH
        )

    run_in_pieces(start_stream, "review_updates")
    expected_sql = f"SELECT review_id, 'first' AS predicted_label FROM ({streams_sql.LABELED_UPDATES})"
    assert_matches_sql(
        spark.read.parquet(output).select("review_id", "predicted_label"),
        odd_dir,
        expected_sql,
    )


def test_best_reviews_stream_does_not_read_target_table(
    spark, odd_dir, output, run_in_pieces, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "read")
        run_in_pieces(
            lambda input_dir: tables.track_best_reviews(
                spark, input_dir, output, ONE_FILE_PER_BATCH
            ),
            "ingested_reviews",
        )
    assert_matches_sql(
        tables.get_best_reviews_table(spark, output).read(),
        odd_dir,
        streams_sql.BEST_REVIEWS,
    )


def test_product_ratings(spark, odd_dir, output, run_in_pieces):
    run_in_pieces(
        lambda input_dir: tables.track_product_ratings(
            spark, input_dir, output, ONE_FILE_PER_BATCH
        ),
        "raw_reviews",
    )
    assert_matches_sql(
        tables.get_product_ratings_table(spark, output).read(),
        odd_dir,
        streams_sql.PRODUCT_RATINGS,
    )


def test_daily_labels(spark, odd_dir, output, run_in_pieces):
    def start_stream(input_dir):
        return tables.track_daily_labels(
            spark,
            input_dir,
            output,
            load_current_rules(spark, odd_dir),
            ONE_FILE_PER_BATCH,
        )

    run_in_pieces(start_stream, "ingested_reviews")
    assert_matches_sql(
        tables.get_daily_labels_table(spark, output).read(),
        odd_dir,
        streams_sql.DAILY_LABEL_COUNTS,
    )


def test_sheet_agreement(spark, odd_dir, output, run_in_pieces):
    def start_stream(returned_dir, issued_dir):
        return tables.track_sheet_agreement(
            spark, returned_dir, issued_dir, output, ONE_FILE_PER_BATCH
        )

    run_in_pieces(start_stream, "human_labels", "sheet_metadata")
    assert_matches_sql(
        tables.get_sheet_agreement_table(spark, output).read(),
        odd_dir,
        streams_sql.SHEET_AGREEMENT,
    )


def test_file_with_missing_column_is_reported_and_processed_after_fix(
    spark, tmp_path, output
):
    write_file(tmp_path / "in box/1.parquet", [make_review("a")], REVIEW_UPDATE_SCHEMA)
    rows.start_labeling_stream(spark, f"{tmp_path}/in box", output).awaitTermination()
    schema_without_text = select_fields(
        REVIEW_UPDATE_SCHEMA,
        *(name for name in REVIEW_UPDATE_SCHEMA.names if name != "review_text"),
    )
    write_file(tmp_path / "in box/2.parquet", [make_review("b")], schema_without_text)
    with pytest.raises(StreamingQueryException, match="2.parquet: review_text"):
        rows.start_labeling_stream(
            spark, f"{tmp_path}/in box", output
        ).awaitTermination()
    assert spark.read.parquet(output).count() == 1
    write_file(tmp_path / "in box/2.parquet", [make_review("b")], REVIEW_UPDATE_SCHEMA)
    rows.start_labeling_stream(spark, f"{tmp_path}/in box", output).awaitTermination()
    assert sorted(row.review_id for row in spark.read.parquet(output).collect()) == [
        "a",
        "b",
    ]


def test_redelivered_sheet_does_not_update_state_store(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    for source_name, schema in ("returned", ANNOTATION_SHEET_SCHEMA), (
        "issued",
        METADATA_SHEET_SCHEMA,
    ):
        for batch_index in range(2):
            write_file(
                tmp_path / source_name / f"{batch_index}.parquet",
                [make_sheet_row(1)],
                with_sheet_id(schema),
            )
    query = tables.track_sheet_agreement(
        spark, f"{tmp_path}/returned", f"{tmp_path}/issued", output, ONE_FILE_PER_BATCH
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert not any(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )
