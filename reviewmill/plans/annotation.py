"""Generate annotation sheets for manual labeling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.bounded import count_by
from reviewmill.operators.joins import distinct_join_keys
from reviewmill.operators.sampling import (
    DEFAULT_SAMPLING_DESIGN,
    SamplingDesign,
    sample_annotation_sheet,
)
from reviewmill.schemas import (
    ANNOTATION_SHEET_SCHEMA,
    METADATA_SHEET_SCHEMA,
    select_fields,
)
from reviewmill.sources.parquet import Source, read_dataset
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.sheets import read_sheets, write_sheet
from reviewmill.sources.storage import Storage

log = logging.getLogger(__name__)

BLIND_SHEET_FILE = "annotation_sheet.csv"
METADATA_SHEET_FILE = "metadata_sheet.csv"
SAMPLES_FOLDER = "draws.parquet"


@dataclass(frozen=True)
class IssuedSheet:
    """A sheet's rows, each tagged with the sample it came from, and row counts by status and weak label."""

    rows: DataFrame
    provenance: dict[tuple[str, str | None], int]


def issue_sheet(
    spark: SparkSession,
    labeled: Source,
    output_path: str,
    design: SamplingDesign = DEFAULT_SAMPLING_DESIGN,
    earlier_sheets: Sequence[Source] = (),
    sheet_id: int | None = None,
) -> IssuedSheet:
    """Sample a sheet from the labeled reviews, excluding those on ``earlier_sheets``, and publish it as a directory.

    Annotators get the blind file, which omits the weak labels to avoid biasing them. The metadata file stores the
    weak labels for use after annotation. Both are written from the same persisted sample, so their ids match. If
    given, ``sheet_id`` is added to both file names so that they can be paired when reading multiple sheets.
    """
    suffix = ".csv" if sheet_id is None else f"_id={sheet_id}.csv"
    blind_file, metadata_file = (
        name.replace(".csv", suffix) for name in (BLIND_SHEET_FILE, METADATA_SHEET_FILE)
    )
    candidates = read_dataset(spark, labeled)
    if earlier_sheets:
        issued_ids = [
            read_sheets(
                spark, source, select_fields(ANNOTATION_SHEET_SCHEMA, "review_id")
            )
            for source in earlier_sheets
        ]
        candidates = candidates.join(
            distinct_join_keys(reduce(DataFrame.union, issued_ids), "review_id"),
            "review_id",
            "left_anti",
        )

    sample = sample_annotation_sheet(candidates, design)
    reader = spark.read.schema(sample.schema)
    with PublishedOutput(Storage(spark), output_path).replacing() as staging_path:
        sample.write.parquet(f"{staging_path}/{SAMPLES_FOLDER}")
        saved_sample = reader.parquet(f"{staging_path}/{SAMPLES_FOLDER}")
        blind_sheet = saved_sample.withColumns(
            {"human_label": F.lit(""), "notes": F.lit("")}
        )
        write_sheet(
            blind_sheet.select(*ANNOTATION_SHEET_SCHEMA.names),
            f"{staging_path}/{blind_file}",
        )
        write_sheet(
            saved_sample.select(*METADATA_SHEET_SCHEMA.names),
            f"{staging_path}/{metadata_file}",
        )

    rows = reader.parquet(f"{output_path}/{SAMPLES_FOLDER}")
    label_counts = count_by(rows, "weak_label_status", "weak_label")
    log.info(
        "Issued a sheet of %d reviews; by status and weak label: %s",
        sum(label_counts.values()),
        label_counts,
    )
    return IssuedSheet(rows, label_counts)
