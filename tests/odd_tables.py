"""A complete set of small synthetic tables covering edge cases in the data."""

import random
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from reviewmill import schemas
from reviewmill.labels import HUMAN_LABELS, MODEL_LABELS
from reviewmill.rules import Rule
from tests.rows import (
    MS_PER_DAY,
    NEW_YEAR_2024_MS,
    SAMPLE_TEXT_BY_LABEL,
    make_sheet_row,
    with_sheet_id,
    write_file,
)

TEXT_FRAGMENTS = [
    *SAMPLE_TEXT_BY_LABEL.values(),
    "STOPPED<BR />WORKING",
    "too\N{NO-BREAK SPACE}tight",
    "100%_sure (a.b) it's ${odd} \\o/",
    'She said "fine", twice',
    "\x00\x1f\x7f\b\f\v\r\n\t",
    "İyi ÇOK güzel, ΟΔΟΣ ½ x² cafe\N{COMBINING ACUTE ACCENT} 電池 🎧",
    "<br\n/><<br>br></br>",
]
BLANK_TEXTS = [None, "", " \t", "<br><br />", "\N{NO-BREAK SPACE}"]
PRODUCTS = [
    "B0HEADSET1",
    "B0HEADSET2",
    "b0headset1",
    "B0HEAD\N{KELVIN SIGN}IT3",
    "B0HEADSET4\n",
    "B0SPEAKER1",
    "",
]
RATINGS = [None, 0.0, 1.0, 3.9, 4.0, 5.0, 5.0]
VOTES = [None, -(2**63), -1, 0, 0, 3, 2**63 - 1]
YEAR_5_MS = -62_000_000_000_000
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    -(2**63),
    YEAR_5_MS,
    -1,
    0,
    NEW_YEAR_2024_MS // 1000,
    253_402_300_800_000,
    2**63 - 1,
]
RULES = [
    ("NO_COMPLAINT", "works great", 4.0),
    ("NO_COMPLAINT", "commute", 5.0),
    ("FUNCTIONALITY", "stopped working", None),
    ("FUNCTIONALITY", "side stopped working", None),
    ("BUILD_QUALITY", "hinge broke", None),
    ("SHIPPING", "box was crushed", None),
    ("SHIPPING", "box was crushed", None),
    ("FIT_COMPATIBILITY", "too tight", 1.0),
    ("USABILITY_SETUP", "never written", None),
    ("OTHER", "%_sure (a.b) it's ${odd} \\o", None),
    ("OTHER", "çok", None),
]


def write_edge_case_tables(output_dir, seed=7, size=1):
    """Write every table except the shards. If `size` is 0, only the rules table has rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text():
        return (
            choice(BLANK_TEXTS)
            if rng.random() < 0.1
            else "  ".join(rng.sample(TEXT_FRAGMENTS, choice([1, 1, 1, 2, 3])))
        )

    def random_timestamp_ms():
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else NEW_YEAR_2024_MS + choice([0, 1, 31, 95, 130, 366]) * MS_PER_DAY
        )

    def random_datetime():
        return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
            days=choice([0, 7, 9]), microseconds=choice([0, 0, 1])
        )

    def random_product_id():
        return choice([PRODUCTS[0], choice(PRODUCTS)])

    def random_review(num_ids):
        product_id = random_product_id()
        return {
            "review_id": choice(
                ["r0", f"r{rng.randrange(num_ids)}", f"r{rng.randrange(num_ids)}"]
            ),
            "product_id": product_id,
            "review_title": choice([None, "", "Fine", '\x1f"é']),
            "review_text": random_text(),
            "rating": choice(
                [*RATINGS, float("nan")] if product_id == PRODUCTS[1] else RATINGS
            ),
            "timestamp": random_timestamp_ms(),
            "helpful_votes": choice(VOTES),
            "verified_purchase": choice([None, True, False]),
            "loaded_at": random_datetime(),
        }

    def random_raw_review():
        row = random_review(1)
        row |= {"title": row["review_title"], "helpful_vote": row["helpful_votes"]}
        if rng.random() < 0.3:
            return row | {
                "parent_asin": PRODUCTS[0],
                "user_id": None,
                "timestamp": 5,
                "text": "Works great",
            }
        product_id = choice([random_product_id(), random_product_id(), None])
        return row | {
            "parent_asin": product_id,
            "user_id": choice([None, "", "u"]),
            "text": random_text(),
        }

    def random_product():
        return {
            "parent_asin": choice([*PRODUCTS, None]),
            "title": choice(
                [None, "Headsets", "earphone_kit", "İN-EAR buds", "Studio Headphones"]
            ),
            "categories": choice(
                [
                    None,
                    [],
                    [None, "Audio", "Audio"],
                    *[["Audio", None, "Headphones & Earbuds"]] * 3,
                ]
            ),
            "store": choice([None, None, "Acme", "acme", "Ärger"]),
        }

    def random_sheet_row(**overrides):
        annotation_id = rng.randrange(120)
        row = make_sheet_row(
            annotation_id,
            sheet_id=choice([2, 3]),
            cleaned_review_text=random_text() or "",
            rating=choice(RATINGS),
        )
        return row | {
            name: value for name, value in overrides.items() if rng.random() < 0.9
        }

    def random_annotation_row():
        row = random_sheet_row(
            human_label=choice(
                [*HUMAN_LABELS * 3, None, "", "\N{EM SPACE}", "shipping", "OTHER "]
            ),
            notes=random_text(),
        )
        invalid_overrides = [
            {"review_id": None},
            {"annotation_id": None},
            {"cleaned_review_text": None},
            {"sheet_id": -4},
        ]
        return row | choice([{}] * 12 + invalid_overrides)

    def random_metadata_row():
        statuses = ["LABELED"] * 3 + ["ABSTAIN", "CONFLICT"]
        row = random_sheet_row(
            weak_label=choice([*MODEL_LABELS, None, "OTHER"]),
            weak_label_status=choice(statuses),
        )
        return row | choice([{}] * 12 + [{"sheet_id": 5}])

    def random_run_record():
        return {
            "run_id": f"run{rng.randrange(12)}",
            "run_name": choice([None, None, "a", "B"]),
            "kind": choice(["param", "metric", "metric"]),
            "field_name": choice(
                [
                    "class_weight",
                    "weak_val_macro_f1",
                    "weak_val_macro_f1",
                    "human_accuracy",
                ]
            ),
            "field_value": choice(
                ["0.5", "0.50", "0.50001", "7", "12", "NaN", "1e-3", "0.9\n", "none"]
            ),
            "logged_at": random_datetime(),
        }

    def generate_rows(row_factory, count):
        return [row_factory() for _ in range(count * size)]

    valid_sheet_rows = [
        make_sheet_row(1000 + i, human_label=choice(["SHIPPING", "OTHER"]))
        for i in range(500 * size)
    ]
    training_rows = [
        random_review(1)
        | {
            "review_id": f"r{i}",
            "cleaned_review_text": random_text() or "",
            "weak_label": choice(MODEL_LABELS),
        }
        for i in range(60 * size)
    ]
    rules = [asdict(Rule(rule_id, *rule)) for rule_id, rule in enumerate(RULES)]
    tables = {
        "raw_reviews": (
            generate_rows(random_raw_review, 400),
            schemas.RAW_REVIEW_SCHEMA,
        ),
        "product_meta": (
            generate_rows(random_product, 40),
            schemas.struct(schemas.PRODUCT_SCHEMA, store="string"),
        ),
        "ingested_reviews": (
            generate_rows(lambda: random_review(900), 1200),
            schemas.CANONICAL_REVIEW_SCHEMA,
        ),
        "review_updates": (
            generate_rows(lambda: random_review(1000), 300),
            schemas.REVIEW_UPDATE_SCHEMA,
        ),
        "label_rules": (rules, schemas.LABEL_RULE_SCHEMA),
        "human_labels": (
            valid_sheet_rows + generate_rows(random_annotation_row, 200),
            with_sheet_id(schemas.ANNOTATION_SHEET_SCHEMA),
        ),
        "sheet_metadata": (
            valid_sheet_rows + generate_rows(random_metadata_row, 200),
            with_sheet_id(schemas.METADATA_SHEET_SCHEMA),
        ),
        "training_reviews": (
            training_rows,
            schemas.struct(schemas.TRAINING_EXAMPLE_SCHEMA, timestamp="long"),
        ),
        "run_records": (
            generate_rows(random_run_record, 150),
            schemas.RUN_RECORD_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_file(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)
