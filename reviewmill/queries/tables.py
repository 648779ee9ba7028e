"""Helpers for loading query input tables."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators.labeling import label_corpus
from reviewmill.rules import RuleSet


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir}/{name}.parquet"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def load_current_rules(spark: SparkSession, sf_dir: str) -> RuleSet:
    return RuleSet.from_table(table(spark, sf_dir, "label_rules"))


def load_labeled_store(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Label ingested reviews with the current rules, returning only the ID, rating, labels and requested columns."""
    return label_corpus(
        table(spark, sf_dir, "ingested_reviews"),
        load_current_rules(spark, sf_dir),
        *columns,
    )


def load_returned_and_issued_sheets(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the returned and issued annotation sheets."""
    return table(spark, sf_dir, "human_labels"), table(spark, sf_dir, "sheet_metadata")
