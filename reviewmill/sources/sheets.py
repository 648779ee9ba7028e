"""Read and write annotation sheets as spreadsheet-compatible CSV files.

Returned sheets are edited by hand, and a permissive parser would lose every record after an unbalanced quote. Each
file is therefore either parsed in full or rejected with an error that names it.

A file's sheet_id comes from a ``sheet_id=N`` in its directory or file name. Otherwise, it defaults to the 1-based
position of its input path, so two lists of files are paired in order.
"""

import csv
import io
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.bounded import create_local_dataframe
from reviewmill.errors import DataError, MissingColumnsError
from reviewmill.schemas import require_columns
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.parquet import (
    Source,
    as_paths,
    resolve_arrow_path,
    open_arrow_file,
    read_dataset,
)
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import materialize

# Used for table rows whose sheet_id is missing or null.
DEFAULT_SHEET_ID = 1

_WRITE_OPTIONS = {
    # Spreadsheets escape quotes by doubling them, whereas Spark defaults to a backslash.
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Skip checksum files, which would make a local sheet unreadable after a manual edit.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# RFC 4180: a field is either fully quoted or contains no quotes.
_VALID_QUOTING_PATTERN = re.compile(
    r'(?:(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)(?:[,\r\n]|\Z))*+'
)
_PARSED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "reason": pa.string(),
        "lacks_columns": pa.bool_(),
    }
    | {"record": pa.int64(), "cells": pa.list_(pa.string())}
)
_MAX_REPORTED_ERRORS = 20


@dataclass(frozen=True)
class SheetParseResult:
    """The result of parsing CSV sheets. Each DataFrame starts with the path and sheet_id columns.

    ``files`` includes the reason for each rejected file; rejected files contribute no ``rows``. ``bad_cells`` holds
    the record number, column name and raw value of each cell that failed to cast. Those cells are null in ``rows``.
    """

    files: DataFrame
    rows: DataFrame
    bad_cells: DataFrame

    def raise_for_refusals(self) -> None:
        if (
            rejected := self.files.dropna(subset="reason")
            .orderBy("path")
            .take(_MAX_REPORTED_ERRORS)
        ):
            error_class = (
                MissingColumnsError
                if all(file.lacks_columns for file in rejected)
                else DataError
            )
            raise error_class(
                "\n".join(f"Refused {file.path}: {file.reason}" for file in rejected)
            )

    def raise_for_bad_cells(self) -> None:
        if cells := self.bad_cells.orderBy("path", "record").take(_MAX_REPORTED_ERRORS):
            lines = (
                f"{cell.path}, record {cell.record}: {cell.value!r} is no {cell.column_name}"
                for cell in cells
            )
            raise DataError("\n".join(lines))


def write_sheet(df: DataFrame, path: str) -> None:
    """Write one sheet to a single new file at ``path``, sorted by annotation_id."""
    storage = Storage(df.sparkSession)
    with storage.temporary_folder(f"{path}.staging-") as staging_dir:
        writer = df.coalesce(1).sortWithinPartitions("annotation_id").write
        writer.options(header=True, **_WRITE_OPTIONS).csv(f"{staging_dir}/sheet")
        (part_name,) = storage.names(f"{staging_dir}/sheet", "part-*")
        storage.move(f"{staging_dir}/sheet/{part_name}", path)


def write_sheets(df: DataFrame, output_dir: str) -> None:
    """Write each sheet, regardless of size, to one sheet_id=N/sheet.csv in a new directory, sorted by annotation_id.

    Rows are sorted and formatted in balanced range partitions. Only the concatenation of a sheet's part files runs
    in a single task.
    """
    spark = df.sparkSession
    header = ",".join(df.drop("sheet_id").columns) + "\n"
    add_package_to_worker_path(spark)
    storage = Storage(spark)
    with storage.temporary_folder(f"{output_dir.rstrip('/')}.staging-") as staging_dir:
        # Salt with the input partition ID so that even identical rows are spread across partitions.
        salted_df = df.withColumn("_salt", F.spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            "sheet_id", "annotation_id", "_salt"
        ).drop("_salt")
        writer = partitioned_df.sortWithinPartitions(
            "sheet_id", "annotation_id"
        ).write.partitionBy("sheet_id")
        writer.options(**_WRITE_OPTIONS).csv(f"{staging_dir}/parts")
        storage.make_folder(f"{staging_dir}/sheets")
        staging_uri = storage.qualify(staging_dir)

        def concat_part_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, staging_path = resolve_arrow_path(staging_uri)
            for batch in batches:
                for sheet in batch.to_pylist():
                    temp_path = f"{staging_path}/{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as output_file:
                        output_file.write(header.encode())
                        for path in sorted(sheet["parts"]):
                            with open_arrow_file(path) as part_file:
                                shutil.copyfileobj(part_file, output_file)
                    fs.create_dir(f"{staging_path}/sheets/{sheet['name']}")
                    fs.move(
                        temp_path, f"{staging_path}/sheets/{sheet['name']}/sheet.csv"
                    )
                yield batch.select(["name"])

        dir_name = F.element_at(F.split("path", "/"), -2).alias("name")
        parts_df = (
            _list_files(spark, f"{staging_dir}/parts")
            .groupBy(dir_name)
            .agg(F.collect_list("path").alias("parts"))
        )
        parts_df.mapInArrow(concat_part_files, "name string").count()
        storage.move(f"{staging_dir}/sheets", output_dir)


def is_csv(source: Source) -> bool:
    """Return True unless the source is a DataFrame or all of its paths end in .parquet."""
    if isinstance(source, DataFrame):
        return False
    return not all(path.rstrip("/").endswith(".parquet") for path in as_paths(source))


def read_sheets(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read sheet_id and the schema's columns for every row. Raise on any rejected file or invalid cell."""
    if is_csv(source):
        result = parse_csv_sheets(spark, source, schema)
        result.raise_for_refusals()
        result.raise_for_bad_cells()
        return result.rows.select("sheet_id", *schema.names)
    sheets_df = read_dataset(spark, source)
    require_columns(sheets_df.columns, schema.names, "the sheet")
    sheet_id = (
        F.coalesce("sheet_id", F.lit(DEFAULT_SHEET_ID))
        if "sheet_id" in sheets_df.columns
        else F.lit(DEFAULT_SHEET_ID)
    )
    return sheets_df.select(sheet_id.cast("long").alias("sheet_id"), *schema.names)


def parse_csv_sheets(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> SheetParseResult:
    """Parse each CSV file once, rejecting invalid UTF-8, malformed quoting, wrong field counts and missing columns.

    Columns are matched by name and extra columns are ignored. Empty fields become null; values like "NA" stay text.
    """
    add_package_to_worker_path(spark)
    columns = schema.names

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                records = _parse_csv(file.pop("content"), columns)
                rows = [
                    file,
                    *(
                        file | {"record": number, "cells": cells}
                        for number, cells in enumerate(records, 1)
                    ),
                ]
            except DataError as error:
                rows = [
                    file
                    | {
                        "reason": str(error),
                        "lacks_columns": isinstance(error, MissingColumnsError),
                    }
                ]
            yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)

    input_dfs = [
        _read_file_contents(spark, path).withColumn("position", F.lit(i))
        for i, path in enumerate(as_paths(paths), 1)
    ]
    path_sheet_id = F.regexp_extract(
        "path", r".*sheet_id=(-?\d+)(?:/|\.csv$)", 1
    ).try_cast("long")
    parsed_df = reduce(DataFrame.union, input_dfs).mapInArrow(
        parse_files, from_arrow_schema(_PARSED_SCHEMA)
    )
    parsed_df = materialize(
        parsed_df.withColumn("sheet_id", F.coalesce(path_sheet_id, "position"))
    )

    records_df = parsed_df.dropna(subset="record")
    key_cols = ("path", "sheet_id", "record")
    raw_cols = {field.name: F.col("cells")[i] for i, field in enumerate(schema)}
    cast_cols = {
        name: raw.try_cast(schema[name].dataType) for name, raw in raw_cols.items()
    }
    failures = [
        F.struct(F.lit(name), F.when(cast_cols[name].isNull(), raw))
        for name, raw in raw_cols.items()
    ]
    return SheetParseResult(
        files=parsed_df.where(F.isnull("record")).select(
            "path", "sheet_id", "reason", "lacks_columns"
        ),
        rows=records_df.select(
            *key_cols, *(column.alias(name) for name, column in cast_cols.items())
        ),
        bad_cells=records_df.select(
            *key_cols, F.inline(F.array(*failures)).alias("column_name", "value")
        ).dropna(),
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's path and content, adding back the empty files that Spark lists but doesn't read."""
    files_df = _list_files(spark, path).select("path", "content")
    if files_df.count() == len(files_df._jdf.inputFiles()):
        return files_df
    storage = Storage(spark)
    all_paths_df = create_local_dataframe(
        spark,
        [[storage.qualify(unquote(uri)), b""] for uri in files_df.inputFiles()],
        files_df.schema,
    )
    return files_df.union(
        all_paths_df.join(files_df.select("path"), "path", "left_anti")
    )


def _parse_csv(content: bytes, columns: Sequence[str]) -> Iterator[list[str | None]]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise DataError(f"Byte {error.start} isn't valid UTF-8") from None
    if (valid_end := _VALID_QUOTING_PATTERN.match(text).end()) < len(text):
        line_number = text.count("\n", 0, valid_end) + 1
        raise DataError(
            f"A quote in line {line_number} isn't closed, or isn't at the edge of its field"
        )
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    header = next(records, [])
    require_columns(header, columns, "the header")
    if duplicate_cols := [name for name in columns if header.count(name) > 1]:
        raise DataError(f"The header repeats {', '.join(duplicate_cols)}")
    column_indices = [header.index(name) for name in columns]
    for number, fields in enumerate(records, 1):
        if len(fields) != len(header):
            raise DataError(
                f"Record {number} has {len(fields)} fields instead of {len(header)}"
            )
        yield [fields[i] or None for i in column_indices]
