"""Ingest the raw reviews of one product family into the canonical schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.functions.products import HEADPHONES, ProductFamily
from reviewmill.operators.ingest import canonicalize, filter_reviews_by_family
from reviewmill.operators.joins import distinct_join_keys, prepare_lookup
from reviewmill.schemas import PRODUCT_SCHEMA, RAW_REVIEW_SCHEMA
from reviewmill.sources.parquet import Source, read_external_dataset
from reviewmill.sources.publishing import publish
from reviewmill.sources.shards import (
    decode_shards,
    add_shard_key,
    read_shards,
    read_validated_files,
    validate_files,
)
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardIngestResult:
    """The published reviews, the quarantined shards with their failure reasons, and shard counts."""

    reviews: DataFrame
    quarantine: DataFrame
    shards_found: int
    shards_used: int
    shards_reused: int


def ingest(
    spark: SparkSession,
    catalogue: Source,
    reviews: Source,
    output_path: str,
    family: ProductFamily = HEADPHONES,
) -> DataFrame:
    """Publish the product family's reviews in the canonical schema and return the published dataset."""
    products = read_external_dataset(
        spark, catalogue, PRODUCT_SCHEMA, "the product catalogue"
    )
    raw_reviews = read_external_dataset(
        spark, reviews, RAW_REVIEW_SCHEMA, "the raw reviews"
    )
    return publish(
        canonicalize(filter_reviews_by_family(raw_reviews, products, family)),
        output_path,
    )


def ingest_shards(
    spark: SparkSession,
    catalogue: Source,
    shards: Source,
    output_path: str,
    family: ProductFamily = HEADPHONES,
) -> ShardIngestResult:
    """Like ``ingest``, but for downloaded shards that may be corrupt. Adds the source shard_path to each review.

    Invalid shards are skipped and listed in ``<output_path>.quarantine``. Validation results are saved in
    ``<output_path>.verified``, so a restart or later run only validates new, changed or previously invalid shards.
    Shard files are then read in place. Shards stored in a table are decoded once, and their rows are saved with the
    validation results.
    """
    output_path = output_path.rstrip("/")
    products = read_external_dataset(
        spark, catalogue, PRODUCT_SCHEMA, "the product catalogue"
    )
    input_shards = read_shards(spark, shards)
    shard_count = input_shards.count()
    validation_results, raw_reviews = _verify_new_shards(
        input_shards, f"{output_path}.verified"
    )
    checked_count, invalid_count = validation_results.agg(
        F.count("*"), F.count("reason")
    ).first()
    quarantine = publish(
        validation_results.dropna().hint("rebalance"), f"{output_path}.quarantine"
    )
    reviews = publish(
        canonicalize(
            filter_reviews_by_family(raw_reviews, products, family), "shard_path"
        ),
        output_path,
    )
    log.info(
        "Shards found: %d; used: %d; verified by earlier runs: %d",
        shard_count,
        shard_count - invalid_count,
        shard_count - checked_count,
    )
    return ShardIngestResult(
        reviews,
        quarantine,
        shard_count,
        shard_count - invalid_count,
        shard_count - checked_count,
    )


def _verify_new_shards(
    shards: DataFrame, checkpoint_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the shards not yet known to be valid, and save the results as a new attempt in ``checkpoint_path``.

    Returns this attempt's (shard_path, reason) rows and the raw reviews from all valid shards in ``shards``.
    """
    spark = shards.sparkSession
    has_content = "content" in shards.columns
    attempt_paths = [
        f"{checkpoint_path}/{name}"
        for name in Storage(spark).names(checkpoint_path, "check-??????")
    ]
    pending = (
        add_shard_key(shards) if has_content else materialize(add_shard_key(shards))
    )
    is_valid = F.col("is_verdict") & F.isnull("reason")
    if attempt_paths:
        shard_keys = prepare_lookup(
            pending.select("shard_key").distinct(), at_most=pending.count()
        )
        prior_results = spark.read.parquet(*attempt_paths).join(
            shard_keys, "shard_key", "left_semi"
        )
        pending = pending.join(
            distinct_join_keys(prior_results.filter(is_valid), "shard_key"),
            "shard_key",
            "left_anti",
        )
    checked = decode_shards(pending) if has_content else validate_files(pending)
    attempt = len(attempt_paths) + 1
    new_results = publish(
        checked.withColumn("attempt", F.lit(attempt)),
        f"{checkpoint_path}/check-{attempt:06d}",
    )
    all_results = (
        new_results.unionByName(prior_results) if attempt_paths else new_results
    )
    if has_content:
        valid_shards = prepare_lookup(
            all_results.filter(is_valid).select("shard_key", "attempt")
        )
        reviews = all_results.filter(F.isnull("is_verdict")).join(
            valid_shards, ["shard_key", "attempt"], "left_semi"
        )
    else:
        reviews = read_validated_files(all_results.filter(is_valid))
    return new_results.filter("is_verdict").select("shard_path", "reason"), reviews
