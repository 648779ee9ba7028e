"""Factories for small test inputs. All products, users and reviews are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewmill.labels import MODEL_LABELS
from reviewmill.schemas import struct

NEW_YEAR_2024_MS = 1_704_067_200_000
MS_PER_DAY = 86_400_000
HEADPHONE_PRODUCT_ID = "B0HEADSET1"

# For each label, a text to which the default rules assign exactly that label.
SAMPLE_TEXT_BY_LABEL = dict(
    zip(
        MODEL_LABELS,
        (
            "Works great on my commute",
            "The left side stopped working",
            "The hinge broke in a week",
            "The box was crushed in transit",
            "Far too tight for my head",
            "It came with no instructions",
        ),
        strict=True,
    )
)


def make_product(**changes):
    return {
        "parent_asin": HEADPHONE_PRODUCT_ID,
        "title": "Studio Headphones",
        "categories": ["Headphones & Earbuds"],
    } | changes


def make_raw_review(**changes):
    return {
        "rating": 5.0,
        "title": "Fine",
        "text": "Works great",
        "parent_asin": HEADPHONE_PRODUCT_ID,
        "user_id": "u1",
        "timestamp": NEW_YEAR_2024_MS,
        "helpful_vote": 0,
        "verified_purchase": True,
    } | changes


def make_review(review_id, **changes):
    return {
        "review_id": review_id,
        "product_id": HEADPHONE_PRODUCT_ID,
        "review_title": "Fine",
        "review_text": "Works great",
        "rating": 5.0,
        "timestamp": NEW_YEAR_2024_MS,
        "helpful_votes": 0,
        "verified_purchase": True,
    } | changes


def make_sheet_row(number, **changes):
    """Build a row with the columns of both the annotation and metadata sheets."""
    return {
        "sheet_id": 1,
        "annotation_id": number,
        "review_id": f"r{number}",
        "cleaned_review_text": "The box was crushed",
        "rating": 2.0,
        "human_label": "SHIPPING",
        "notes": None,
        "weak_label": "SHIPPING",
        "weak_label_status": "LABELED",
    } | changes


def with_sheet_id(schema):
    return struct(struct(sheet_id="long"), schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_file(path, rows, schema, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, **options)
    return str(path)
