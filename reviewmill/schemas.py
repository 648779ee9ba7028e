"""Schema definitions for the datasets shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reviewmill.errors import MissingColumnsError


def struct(*bases: StructType, **columns: DataType | str) -> StructType:
    """Build a schema from ``bases`` followed by ``columns``. Unlike parsing DDL, this needs no active session."""
    schema = StructType([field for base in bases for field in base])
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


RAW_REVIEW_SCHEMA = struct(
    rating="double",
    title="string",
    text="string",
    parent_asin="string",
    user_id="string",
    timestamp="long",
    helpful_vote="long",
    verified_purchase="boolean",
)

PRODUCT_SCHEMA = struct(
    parent_asin="string", title="string", categories=ArrayType(StringType())
)

CANONICAL_REVIEW_SCHEMA = struct(
    review_id="string",
    product_id="string",
    review_title="string",
    review_text="string",
    rating="double",
    timestamp="long",
    helpful_votes="long",
    verified_purchase="boolean",
)

REVIEW_UPDATE_SCHEMA = struct(CANONICAL_REVIEW_SCHEMA, loaded_at="timestamp")

TRAINING_EXAMPLE_SCHEMA = struct(
    review_id="string", cleaned_review_text="string", weak_label="string"
)

LABEL_RULE_SCHEMA = struct(
    rule_id="long", label="string", phrase="string", min_rating="double"
)

# Annotators fill in the annotation sheet. The metadata sheet is withheld from them until they return it.
_SHEET_ROW_SCHEMA = struct(
    annotation_id="long",
    review_id="string",
    cleaned_review_text="string",
    rating="double",
)
ANNOTATION_SHEET_SCHEMA = struct(
    _SHEET_ROW_SCHEMA, human_label="string", notes="string"
)
METADATA_SHEET_SCHEMA = struct(
    _SHEET_ROW_SCHEMA, weak_label="string", weak_label_status="string"
)
EVALUATION_ROW_SCHEMA = struct(
    review_id="string", cleaned_review_text="string", human_label="string"
)

RUN_RECORD_SCHEMA = struct(
    run_id="string",
    run_name="string",
    kind="string",
    field_name="string",
    field_value="string",
    logged_at="timestamp",
)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def require_columns(
    present: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing the missing columns if the input lacks any required ones."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing from {input_name}: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Select, order and cast columns to match the schema. Missing columns raise instead of being filled with nulls."""
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, schema.names, input_name)
    mismatched_fields = [
        field for field in schema if actual_types[field.name] != field.dataType
    ]
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in mismatched_fields
    }
    return df.select([casts.get(name, name) for name in schema.names])
