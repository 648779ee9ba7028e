import csv
import itertools
from pathlib import Path

import pytest

from reviewmill.errors import DataError, MissingColumnsError
from reviewmill.plans.validation import (
    UNKNOWN,
    check_sheet_files,
    publish_merged,
    validate_sheets,
)
from reviewmill.schemas import ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA
from reviewmill.sources.sheets import read_sheets, write_sheet, write_sheets
from tests.compare import assert_same_rows
from tests.rows import make_df, make_sheet_row, with_sheet_id

RETURNED = with_sheet_id(ANNOTATION_SHEET_SCHEMA)
ISSUED = with_sheet_id(METADATA_SHEET_SCHEMA)


def save_csv(path, rows, columns, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    special_chars = '\0"\r\n, \\é#\N{BYTE ORDER MARK}'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    values += ["NA", "null", "007", "1e5", "long " * 50_000]
    rows = [
        make_sheet_row(-n, sheet_id=n % 3, review_id=value, notes=value)
        for n, value in enumerate(values)
    ]
    write_sheets(make_df(spark, rows, RETURNED), f"{tmp_path}/sheets")
    assert_same_rows(
        read_sheets(spark, f"{tmp_path}/sheets", ANNOTATION_SHEET_SCHEMA),
        make_df(spark, rows, RETURNED),
    )

    (csv_path,) = (tmp_path / "sheets/sheet_id=0").iterdir()
    with open(csv_path, newline="", encoding="utf-8") as file:
        notes = [row["notes"] for row in csv.DictReader(file)]
    assert notes == values[::3][::-1]


def test_multi_partition_sheet_is_written_as_single_sorted_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    annotation_ids = [*range(90, 0, -1), *[7] * 30]
    sheets_df = make_df(
        spark,
        [
            *map(make_sheet_row, annotation_ids),
            *(make_sheet_row(n, sheet_id=2) for n in range(25)),
        ],
        RETURNED,
    )
    write_sheets(sheets_df, f"{tmp_path}/sheets")
    assert_same_rows(
        read_sheets(spark, f"{tmp_path}/sheets", ANNOTATION_SHEET_SCHEMA), sheets_df
    )
    (csv_path,) = (tmp_path / "sheets/sheet_id=1").iterdir()
    assert [
        int(line.partition(",")[0]) for line in csv_path.read_text().splitlines()[1:]
    ] == sorted(annotation_ids)
    assert [path.name for path in tmp_path.iterdir()] == ["sheets"]


def test_malformed_files_are_reported_without_blocking_valid_files(spark, tmp_path):
    # The corruption below is synthetic, created for this test.
    rows = [
        make_sheet_row(1),
        make_sheet_row(2, notes="NOTE"),
        make_sheet_row(3, notes="\nquoted"),
    ]
    valid_csv = Path(
        save_csv(tmp_path / "in box/whole.csv", rows, ANNOTATION_SHEET_SCHEMA.names)
    ).read_bytes()
    malformed_csvs = {
        name: valid_csv.replace(b"NOTE", text)
        for name, text in (("quote", b'"unsure'), ("fields", b"a,b"))
    }
    malformed_csvs |= {
        "UTF-8": valid_csv.replace(b"NOTE", b"\xff"),
        "missing": b"",
        "repeats": b"notes," + valid_csv,
    }
    for name, content in malformed_csvs.items():
        (tmp_path / f"in box/{name}.csv").write_bytes(content)
    report = check_sheet_files(spark, f"{tmp_path}/in box", f"{tmp_path}/out")
    file_results = {Path(row.path).stem: row for row in report.files.collect()}
    assert (
        file_results.pop("whole")[2:] == (True, 3, 3, 57, 0, None)
        and report.files.count() == 6
    )
    assert all(
        name in file_results[name].reason and file_results[name].rows_read is None
        for name in malformed_csvs
    )
    with pytest.raises(DataError, match="quote.csv"):
        report.raise_for_refusals()


def test_files_are_paired_by_position_and_invalid_cells_fail_only_their_sheet(
    spark, tmp_path
):
    overrides = [{}, {}, {"annotation_id": "7x", "rating": "4,5"}]
    returned_paths = [
        save_csv(
            tmp_path / f"{n}.csv",
            [make_sheet_row(1) | overrides[n]],
            ANNOTATION_SHEET_SCHEMA.names,
        )
        for n in range(3)
    ]
    issued_paths = [
        save_csv(
            tmp_path / f"kept/{n}.csv", [make_sheet_row(1)], METADATA_SHEET_SCHEMA.names
        )
        for n in range(3)
    ]
    validation = validate_sheets(
        spark, returned_paths, issued_paths, f"{tmp_path}/out", expected_rows=1
    )
    assert_same_rows(
        validation.verdicts.select("sheet_id", "passed"),
        [(1, True), (2, True), (3, False)],
    )
    assert_same_rows(
        validation.findings.select("column_name", "value"), overrides[2].items()
    )
    with pytest.raises(DataError, match="both sheet 1"):
        validate_sheets(spark, returned_paths[0], f"{tmp_path}/kept", f"{tmp_path}/out")


def test_spreadsheet_export_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    rows = [
        make_sheet_row(1, notes='two\nlines, "quoted"'),
        make_sheet_row(2, human_label=None),
    ]
    write_sheet(make_df(spark, rows, ANNOTATION_SHEET_SCHEMA), str(path))
    save_csv(
        path,
        rows,
        [*ANNOTATION_SHEET_SCHEMA.names[::-1], "weak_label"],
        "utf-8-sig",
        lineterminator="\r\n",
    )
    assert_same_rows(
        read_sheets(spark, str(path), ANNOTATION_SHEET_SCHEMA),
        make_df(spark, rows, RETURNED),
    )


def test_read_sheets_handles_mixed_csv_dialects_and_column_orders(spark, tmp_path):
    rows = [make_sheet_row(1, sheet_id=sheet_id) for sheet_id in range(3)]
    save_csv(
        tmp_path / "sheet_id=0/a.csv",
        rows[:1],
        ANNOTATION_SHEET_SCHEMA.names,
        lineterminator="\n",
    )
    save_csv(
        tmp_path / "sheet_id=1/b c.csv",
        rows[1:2],
        ANNOTATION_SHEET_SCHEMA.names,
        lineterminator="\r\n",
    )
    save_csv(
        tmp_path / "sheet_id=2/d.csv",
        rows[2:],
        ANNOTATION_SHEET_SCHEMA.names[::-1],
        quoting=csv.QUOTE_ALL,
    )
    assert_same_rows(
        read_sheets(spark, str(tmp_path), ANNOTATION_SHEET_SCHEMA),
        make_df(spark, rows, RETURNED),
    )


def test_read_sheets_raises_on_missing_required_columns(spark, tmp_path):
    save_csv(
        tmp_path / "sheet_id=1/a.csv",
        [make_sheet_row(1)] * 5,
        ANNOTATION_SHEET_SCHEMA.names,
    )
    save_csv(
        tmp_path / "sheet_id=2/a.csv",
        [make_sheet_row(1)],
        ANNOTATION_SHEET_SCHEMA.names[:-2],
    )
    with pytest.raises(MissingColumnsError, match="human_label, notes"):
        read_sheets(spark, str(tmp_path), ANNOTATION_SHEET_SCHEMA)


def test_valid_csv_pair_produces_merged_sheet_and_agreement_metrics(spark, tmp_path):
    rows = [
        make_sheet_row(1),
        make_sheet_row(2, human_label="OTHER"),
        make_sheet_row(3, weak_label=None, weak_label_status="ABSTAIN"),
        make_sheet_row(
            4,
            weak_label=None,
            weak_label_status="CONFLICT",
            human_label="FUNCTIONALITY",
        ),
    ]
    returned_path = save_csv(
        tmp_path / "returned.csv", rows, ANNOTATION_SHEET_SCHEMA.names
    )
    issued_path = save_csv(tmp_path / "issued.csv", rows, METADATA_SHEET_SCHEMA.names)
    validation = validate_sheets(
        spark, returned_path, issued_path, f"{tmp_path}/out", expected_rows=4
    )
    validation.raise_for_failures()
    assert_same_rows(validation.verdicts, [(1, 4, 4, 0, 0, 0, 0, True, 0.5)])
    agreement = validation.agreement
    assert agreement.human_labels == {"SHIPPING": 2, "OTHER": 1, "FUNCTIONALITY": 1}
    assert agreement.statuses == {"LABELED": 2, "ABSTAIN": 1, "CONFLICT": 1}
    assert agreement.human_labels_by_status["CONFLICT"] == {"FUNCTIONALITY": 1}
    assert agreement.precision == [("SHIPPING", 2, 1, 0.5, 0.5)]
    for schema in (ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA):
        merged_df = read_sheets(spark, f"{tmp_path}/out/merged", schema)
        assert_same_rows(merged_df, make_df(spark, rows, with_sheet_id(schema)))


def test_agreement_counts_high_cardinality_unknown_labels_and_statuses(spark, tmp_path):
    rows = [make_sheet_row(n, weak_label=f"label {n}") for n in range(1, 10_002)]
    rows += [
        make_sheet_row(n, weak_label_status=f"status {n}")
        for n in range(10_002, 20_003)
    ]
    returned_df, issued_df = (
        make_df(spark, rows, with_sheet_id(schema))
        for schema in (ANNOTATION_SHEET_SCHEMA, METADATA_SHEET_SCHEMA)
    )
    agreement = validate_sheets(
        spark, returned_df, issued_df, f"{tmp_path}/out", expected_rows=len(rows)
    ).agreement
    assert agreement.statuses == {"LABELED": 10_001, UNKNOWN: 10_001}
    assert [tuple(row)[:3] for row in agreement.precision] == [(UNKNOWN, 10_001, 0)]


def test_validation_errors_are_reported_and_fail_only_their_sheet(spark, tmp_path):
    overrides = [
        {},
        {"annotation_id": 1},
        {"review_id": "cut"},
        {"human_label": " "},
        {"human_label": "shipping"},
    ]
    issued_rows = [
        make_sheet_row(annotation_id, sheet_id=sheet_id)
        for sheet_id in range(6)
        for annotation_id in (1, 2)
    ]
    returned_rows = [
        row | (overrides[row["sheet_id"]] if row["annotation_id"] == 2 else {})
        for row in issued_rows[:-2]
    ]
    input_dfs = make_df(spark, returned_rows, RETURNED), make_df(
        spark, issued_rows, ISSUED
    )
    validation = validate_sheets(spark, *input_dfs, f"{tmp_path}/out", expected_rows=2)
    assert (validation.passed_sheets, validation.failed_sheets) == (1, 5)
    assert [path.name for path in (tmp_path / "out/merged").glob("sheet_id=*")] == [
        "sheet_id=0"
    ]
    assert_same_rows(
        validation.findings.select("sheet_id", "fault", "value"),
        [
            (1, "repeated in human_labels", "1"),
            (2, "absent from sheet_metadata", "cut"),
            (2, "absent from human_labels", "r2"),
            (3, "missing", " "),
            (4, "invalid", "shipping"),
            (5, "absent from human_labels", "r1"),
            (5, "absent from human_labels", "r2"),
        ],
    )
    with pytest.raises(DataError, match="'shipping'"):
        validation.raise_for_failures()


def test_all_annotations_with_duplicate_join_keys_are_quarantined(spark, tmp_path):
    returned_rows = [
        make_sheet_row(1),
        make_sheet_row(2),
        make_sheet_row(2),
        make_sheet_row(3),
        make_sheet_row(None),
        make_sheet_row(None),
        make_sheet_row(4),
    ]
    issued_rows = [
        make_sheet_row(1),
        make_sheet_row(2),
        make_sheet_row(3),
        make_sheet_row(3),
    ]
    merged_df = publish_merged(
        spark,
        make_df(spark, returned_rows, RETURNED),
        make_df(spark, issued_rows, ISSUED),
        f"{tmp_path}/out",
    )
    assert_same_rows(
        merged_df.select("annotation_id", "weak_label"), [(1, "SHIPPING"), (4, None)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/ambiguous"),
        make_df(spark, returned_rows[1:-1], RETURNED),
    )
