"""Apply incremental updates to the review store and its derived tables.

Every job here is idempotent and safe to rerun after an interruption. When updating a derived table, ``canonical``
must contain all reviews that the table currently reflects, including earlier updates.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.errors import DataError
from reviewmill.functions.times import utc_month
from reviewmill.operators.dedupe import deduplicate
from reviewmill.operators.joins import distinct_join_keys, prepare_lookup
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.preprocess import clean_reviews, preprocess
from reviewmill.operators.updates import (
    UNCHANGED,
    compute_changes_per_load,
    find_candidate_versions,
    refresh_processed,
)
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.schemas import (
    CANONICAL_REVIEW_SCHEMA,
    REVIEW_UPDATE_SCHEMA,
    conform_to_schema,
    struct,
)
from reviewmill.sources.keyed_table import KeyedTable
from reviewmill.sources.parquet import Source, read_dataset
from reviewmill.sources.provenance import rows_digest, source_digest
from reviewmill.sources.publishing import PublishedOutput, publish
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import temporary_table

log = logging.getLogger(__name__)

_STORED_REVIEW_SCHEMA = struct(CANONICAL_REVIEW_SCHEMA, change_type="string")
_FIRST_VERSION = "start"
_LOADS_PER_PASS = 100
_BUCKET_COLUMN = "product_bucket"
_BUCKETS_FILE = "_buckets"


def get_review_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the deduplicated store. change_type records how each review differs from the store's initial version."""
    return KeyedTable(spark, path, _STORED_REVIEW_SCHEMA, ["review_id"])


def init_store(spark: SparkSession, canonical: Source, path: str) -> None:
    """Write the store's first version, unless it has one. It is an error if that was made from other reviews."""
    store = get_review_store(spark, path)
    reviews = _read_canonical(spark, canonical)
    tag = f"{_FIRST_VERSION}_{source_digest(spark, reviews)}"
    if store.tags()[:1] not in ([], [tag]):
        raise DataError(
            f"The store at {path} was started from other reviews; deliver changes as loads"
        )
    store.commit(
        tag,
        deduplicate(reviews).withColumn("change_type", F.lit(UNCHANGED)),
        at_most=reviews.count(),
    )


def apply_loads(spark: SparkSession, updates: Source, path: str) -> DataFrame:
    """Commit pending loads in chronological order and return the store's contents.

    A load is the set of rows sharing a loaded_at. Its tag also includes the row count and digest, so a load with added
    or modified rows is reapplied. Only the rows that a load changes are written.
    """
    store = get_review_store(spark, path)
    updates_df = conform_to_schema(
        read_dataset(spark, updates), REVIEW_UPDATE_SCHEMA, "the updates"
    )
    load_micros = F.unix_micros("loaded_at").alias("moment")
    tag = F.concat_ws(
        "_", F.lit("load"), "moment", rows_digest(*CANONICAL_REVIEW_SCHEMA.names)
    ).alias("tag")
    loads = updates_df.withColumn("moment", load_micros).groupBy("moment").agg(tag)
    while True:
        applied_tags = create_local_dataframe(
            spark, [[name] for name in store.tags()], "tag string"
        )
        pending = (
            loads.join(applied_tags, "tag", "left_anti")
            .orderBy("moment")
            .take(_LOADS_PER_PASS)
        )
        if any(load.moment is None for load in pending):
            raise DataError("Every update needs a loaded_at")
        if pending:
            batch = updates_df.filter(
                load_micros.isin([load.moment for load in pending])
            )
            changes = compute_changes_per_load(
                store.read(only=distinct_join_keys(batch, "review_id")), batch
            ).withColumn("moment", load_micros)
            tags = prepare_lookup(
                create_local_dataframe(spark, pending, "tag string, moment long"),
                at_most=len(pending),
            )
            store.commit_each(
                [load.tag for load in pending], changes.join(tags, "moment")
            )
            log.info("Applied %d loads to %s", len(pending), path)
        if len(pending) < _LOADS_PER_PASS:
            return store.read()


def init_processed(
    spark: SparkSession, canonical: Source, path: str, buckets: int | None = None
) -> None:
    """Publish the processed table partitioned by product hash bucket, by default one bucket per shuffle partition."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    storage = Storage(spark)
    with PublishedOutput(storage, path).replacing() as staging_path:
        _write_buckets(
            preprocess(_read_canonical(spark, canonical)), buckets, staging_path
        )
        storage.write_text(f"{staging_path}/{_BUCKETS_FILE}", str(buckets))


def update_processed(
    spark: SparkSession, canonical: Source, updates: Source, path: str
) -> DataFrame:
    """Apply the updates to the processed table at ``path``.

    For a table created by ``init_processed``, only the buckets of affected products are read, and they are replaced
    once all of them are staged. Any other table is fully rewritten.
    """
    storage = Storage(spark)
    output = PublishedOutput(storage, path)
    output.recover()
    with temporary_table(
        _read_candidate_versions(spark, canonical, updates)
    ) as candidates:
        if not storage.exists(f"{path}/{_BUCKETS_FILE}"):
            return publish(
                refresh_processed(spark.read.parquet(path), candidates), path
            )
        buckets = int(storage.read_text(f"{path}/{_BUCKETS_FILE}"))
        affected_buckets = sorted(
            row[0]
            for row in candidates.select(_bucket_id(buckets)).distinct().collect()
        )
        reader = spark.read.schema(
            struct(preprocess(candidates.limit(0)).schema, product_bucket="integer")
        )
        existing = (
            reader.parquet(path)
            .filter(F.col(_BUCKET_COLUMN).isin(affected_buckets))
            .drop(_BUCKET_COLUMN)
        )
        with output.replacing_partitions(
            f"{_BUCKET_COLUMN}={bucket}" for bucket in affected_buckets
        ) as staging_path:
            _write_buckets(
                refresh_processed(existing, candidates), buckets, staging_path
            )
    log.info("Rewrote %d of the %d buckets of %s", len(affected_buckets), buckets, path)
    return reader.parquet(path).drop(_BUCKET_COLUMN)


def publish_month_partitions(
    spark: SparkSession, canonical: Source, path: str, rules: RuleSet = DEFAULT_RULES
) -> None:
    """Publish labeled reviews partitioned by review_month. Product history is omitted, so months are independent."""
    with PublishedOutput(Storage(spark), path).replacing() as staging_path:
        _label_by_month(_read_canonical(spark, canonical), rules).write.partitionBy(
            "review_month"
        ).parquet(staging_path)


def update_month_partitions(
    spark: SparkSession,
    canonical: Source,
    updates: Source,
    path: str,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite only the month partitions that contain any version of an updated review.

    Returns the table with a ``rewritten`` column that flags rows in the overwritten partitions.
    """
    output = PublishedOutput(Storage(spark), path)
    output.recover()
    with temporary_table(
        _read_candidate_versions(spark, canonical, updates)
    ) as candidates:
        # Dates are limited to the years 1 to 9999, so the number of months collected is bounded.
        distinct_months = candidates.select(
            _month_partition_value(utc_month(F.col("timestamp")))
        ).distinct()
        months = sorted(row[0] for row in distinct_months.collect())
        is_affected = _month_partition_value(F.col("review_month")).isin(months)

        upserts = _label_by_month(candidates, rules)
        reader = spark.read.schema(upserts.schema)
        existing = reader.parquet(path).filter(is_affected)
        unchanged = existing.join(
            distinct_join_keys(candidates, "review_id"), "review_id", "left_anti"
        )
        with output.replacing_partitions(
            f"review_month={month}" for month in months
        ) as staging_path:
            upserts.unionByName(unchanged).write.partitionBy("review_month").parquet(
                staging_path
            )
    log.info("Rewrote %d months of %s", len(months), path)
    return reader.parquet(path).withColumn("rewritten", is_affected)


def _bucket_id(buckets: int) -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int")


def _write_buckets(processed: DataFrame, buckets: int, path: str) -> None:
    processed.withColumn(_BUCKET_COLUMN, _bucket_id(buckets)).hint(
        "rebalance", _BUCKET_COLUMN
    ).write.partitionBy(_BUCKET_COLUMN).parquet(path)


def _read_canonical(spark: SparkSession, source: Source) -> DataFrame:
    return conform_to_schema(
        read_dataset(spark, source), CANONICAL_REVIEW_SCHEMA, "the canonical reviews"
    )


def _read_candidate_versions(
    spark: SparkSession, canonical: Source, updates: Source
) -> DataFrame:
    return find_candidate_versions(
        _read_canonical(spark, canonical), _read_canonical(spark, updates)
    )


def _label_by_month(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    with_month = deduplicate(reviews).withColumn(
        "review_month", utc_month(F.col("timestamp"))
    )
    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    return add_weak_labels(
        clean_reviews(with_month.hint("rebalance", "review_month")), rules
    )


def _month_partition_value(month: Column) -> Column:
    """Format a month as it appears in Spark's partition directory name."""
    return F.coalesce(month.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
