import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.labels import ABSTAIN, CONFLICT, LABELED, MODEL_LABELS
from reviewmill.operators.sampling import (
    GLOBAL_SAMPLE,
    DEFAULT_SAMPLING_DESIGN,
    SamplingDesign,
    draw,
    sample_annotation_sheet,
)
from reviewmill.plans.annotation import (
    BLIND_SHEET_FILE,
    METADATA_SHEET_FILE,
    issue_sheet,
)
from reviewmill.queries import annotation, weak_labels
from reviewmill.queries.weak_labels_sql import LABELED_REVIEWS
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA
from tests.compare import assert_same_rows, connect_duckdb

SUFFICIENT_LABEL_COUNTS = dict.fromkeys(MODEL_LABELS, 90) | {ABSTAIN: 400, CONFLICT: 60}


def make_labeled_df(spark, stratum_sizes):
    rows = []
    for stratum, size in stratum_sizes.items():
        label, status = (
            (None, stratum) if stratum in (ABSTAIN, CONFLICT) else (stratum, LABELED)
        )
        rows += [
            (f"{stratum}-{n}", f'Text "{n}", uncut', 3.0, label, status)
            for n in range(size)
        ]
    schema = "review_id string, cleaned_review_text string, rating double, weak_label string, weak_label_status string"
    return create_local_dataframe(spark, rows, schema)


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_small_sample_is_prefix_of_full_sample(spark):
    reviews_df = make_labeled_df(spark, SUFFICIENT_LABEL_COUNTS)
    full_sample_df = draw(reviews_df, {ABSTAIN: 10**6, GLOBAL_SAMPLE: 10**6})
    assert full_sample_df.count() == 400 + 1000
    for quota in (1, 37):
        assert_same_rows(
            draw(reviews_df, {ABSTAIN: quota, GLOBAL_SAMPLE: quota}),
            full_sample_df.filter(F.col("slot") <= quota),
        )


def test_sampling_is_uniform_across_input(spark):
    sampled_rows = draw(
        make_labeled_df(spark, {ABSTAIN: 10_000}), {ABSTAIN: 2000}
    ).collect()
    decile_counts = Counter(
        int(row.review_id.partition("-")[2]) // 1000 for row in sampled_rows
    )
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


def test_sheet_fills_quotas_and_includes_all_rows_of_small_strata(spark):
    stratum_sizes = SUFFICIENT_LABEL_COUNTS | {"SHIPPING": 7, CONFLICT: 0}
    sheet = sample_annotation_sheet(make_labeled_df(spark, stratum_sizes)).collect()
    sampled_counts = Counter(row.draw for row in sheet)
    assert 0 < sampled_counts.pop(GLOBAL_SAMPLE) <= 20
    assert sampled_counts == Counter(
        {
            stratum: min(quota, stratum_sizes[stratum])
            for stratum, quota in DEFAULT_SAMPLING_DESIGN.quotas.items()
        }
    )
    assert len({row.review_id for row in sheet}) == len(sheet)
    assert sorted(row.annotation_id for row in sheet) == list(range(1, len(sheet) + 1))
    assert len({row.draw for row in sheet if row.annotation_id <= 30}) > 4


def test_sheet_depends_on_seed_but_not_partitioning_or_row_order(spark):
    reviews_df = make_labeled_df(spark, SUFFICIENT_LABEL_COUNTS)
    sheet = sample_annotation_sheet(reviews_df).collect()
    assert_same_rows(
        sample_annotation_sheet(
            reviews_df.repartition(7).sortWithinPartitions(F.desc("review_id"))
        ),
        sheet,
    )
    reseeded_sheet = sample_annotation_sheet(
        reviews_df, SamplingDesign(seed=1)
    ).collect()
    assert {row.review_id for row in reseeded_sheet} != {row.review_id for row in sheet}


def test_issued_files_are_consistent_and_next_sheet_has_no_overlap(spark, tmp_path):
    reviews_df = make_labeled_df(
        spark, {stratum: 2 * size for stratum, size in SUFFICIENT_LABEL_COUNTS.items()}
    )
    first_sheet = issue_sheet(spark, reviews_df, str(tmp_path / "first"))
    blind_rows, metadata_rows = (
        read_csv(tmp_path / "first" / name)
        for name in (BLIND_SHEET_FILE, METADATA_SHEET_FILE)
    )
    assert (list(blind_rows[0]), list(metadata_rows[0])) == (
        ANNOTATION_SHEET_SCHEMA.names,
        METADATA_SHEET_SCHEMA.names,
    )
    assert [int(row["annotation_id"]) for row in blind_rows] == list(
        range(1, sum(first_sheet.provenance.values()) + 1)
    )
    assert [row["review_id"] for row in blind_rows] == [
        row["review_id"] for row in metadata_rows
    ]
    assert {row["human_label"] + row["notes"] for row in blind_rows} == {""}

    previous_paths = [str(tmp_path / "first" / BLIND_SHEET_FILE)]
    second_sheet = issue_sheet(
        spark,
        reviews_df,
        str(tmp_path / "second"),
        SamplingDesign(independent_global_draw=False),
        previous_paths,
    )
    assert (
        len(
            {row.review_id for row in second_sheet.rows.collect()}
            - {row["review_id"] for row in blind_rows}
        )
        == 500
    )


@pytest.fixture(scope="module")
def store(sf_dir):
    columns = "review_id, cleaned_review_text, rating, weak_label, weak_label_status"
    return (
        connect_duckdb(sf_dir)
        .sql(f"SELECT {columns} FROM ({LABELED_REVIEWS})")
        .fetchall()
    )


def test_annotation_sample_matches_store_rows_and_meets_quotas(spark, sf_dir, store):
    sheet = annotation.create_annotation_sample(spark, sf_dir).collect()
    assert {row[1:] for row in sheet} <= set(store)
    available_counts, sampled_counts = (
        Counter(row[-2] or row[-1] for row in rows) for rows in (store, sheet)
    )
    min_counts = available_counts & Counter(DEFAULT_SAMPLING_DESIGN.quotas)
    assert (
        sampled_counts >= min_counts
        and sampled_counts.total() <= min_counts.total() + 20
    )


def test_next_annotation_sheet_excludes_previously_issued_reviews(spark, sf_dir):
    issued_ids = connect_duckdb(sf_dir).sql(
        "SELECT review_id FROM human_labels UNION SELECT review_id FROM sheet_metadata"
    )
    sheet = annotation.next_annotation_sheet(spark, sf_dir).collect()
    assert (
        len({(row.review_id,) for row in sheet} - set(issued_ids.fetchall()))
        == len(sheet)
        > 400
    )
    assert sorted(row.slot for row in sheet if row.draw == GLOBAL_SAMPLE) == list(
        range(1, 21)
    )


def test_inspection_sample_includes_total_count_per_label(spark, sf_dir, store):
    label_counts = Counter(row[3] for row in store)
    expected = [
        (label, slot, label_counts[label])
        for label in MODEL_LABELS
        for slot in range(1, 11)
    ]
    assert_same_rows(
        [
            row[:3]
            for row in weak_labels.label_inspection_sample(spark, sf_dir).collect()
        ],
        expected,
    )
