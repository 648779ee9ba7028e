"""TF-IDF on DataFrames, with no vocabulary size limit and no collisions between terms."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmill.functions.text import tokens
from reviewmill.model.term_matrix import TermMatrix, model_terms
from reviewmill.operators.joins import estimate_broadcast_size
from reviewmill.session import add_package_to_worker_path

BROADCAST_WEIGHTS_SETTING = "spark.reviewmill.maxBroadcastWeights"
_DEFAULT_BROADCAST_WEIGHTS = 2_000_000


def max_broadcast_terms(spark: SparkSession, weights_per_term: int) -> int:
    """Return the maximum number of terms to broadcast with their weights. A very long term counts as several."""
    return (
        int(spark.conf.get(BROADCAST_WEIGHTS_SETTING, str(_DEFAULT_BROADCAST_WEIGHTS)))
        // weights_per_term
    )


def fit_vocabulary(
    documents: DataFrame, text_col: str = "cleaned_review_text"
) -> DataFrame:
    """Return one row per term with its document_count, occurrences and smoothed inverse document frequency."""
    # Append each document's distinct tokens to its tokens, so that one aggregation computes both counts.
    combined_tokens = F.concat("tokens", F.array_distinct("tokens"))
    is_occurrence = F.col("index") < F.col("length")
    return (
        documents.select(tokens(F.col(text_col)).alias("tokens"))
        .withColumn("length", F.size("tokens"))
        .select("length", F.posexplode(combined_tokens).alias("index", "term"))
        .groupBy("term")
        .agg(
            F.count_if(~is_occurrence).alias("document_count"),
            F.count_if(is_occurrence).alias("occurrences"),
        )
        .withColumn(
            "idf",
            F.ln(
                (1 + documents.agg(F.count("*")).scalar())
                / (1 + F.col("document_count"))
            )
            + 1,
        )
    )


def compute_tfidf(
    documents: DataFrame,
    vocabulary: DataFrame,
    key_col: str = "review_id",
    text_col: str = "cleaned_review_text",
) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors, as one (key, term, term_count, weight) row per document and known term.

    Document keys must be unique. The vocabulary should be materialized because its size is estimated first: a small
    one is broadcast to avoid a shuffle, and a large one is joined.
    """
    if estimate_broadcast_size(vocabulary) <= max_broadcast_terms(
        documents.sparkSession, 1
    ):
        return _compute_tfidf_by_broadcast(documents, vocabulary, key_col, text_col)
    return compute_tfidf_by_join(documents, vocabulary, key_col, text_col).select(
        key_col, "term", "term_count", "weight"
    )


def compute_tfidf_by_join(
    documents: DataFrame, vocabulary: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Compute the same weights as ``compute_tfidf`` by joining a vocabulary of any size, keeping its other columns.

    Common words skew this join. Both sides are plain shuffles, so adaptive query execution splits skewed partitions.
    """
    raw_weight = F.col("term_count") * F.col("idf")
    norm = F.sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(key_col)))
    return (
        documents.select(key_col, text_col)
        .repartition(key_col)
        .select(key_col, F.explode(tokens(F.col(text_col))).alias("term"))
        .groupBy(key_col, "term")
        .agg(F.count("*").cast("int").alias("term_count"))
        .join(vocabulary, "term")
        .withColumn("weight", raw_weight / norm)
    )


def _compute_tfidf_by_broadcast(
    documents: DataFrame, vocabulary: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    add_package_to_worker_path(documents.sparkSession)
    table = vocabulary.select("term", "idf").toArrow()
    # Out-of-vocabulary terms get position -1, which selects the appended idf of 0.
    lookup = (
        pd.Index(table["term"].to_numpy()),
        np.append(table["idf"].to_numpy(), 0.0),
    )
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(lookup)

    @F.arrow_udf("array<struct<term: string, term_count: int, weight: double>>")
    def vectorize(tokenized: pa.Array) -> pa.Array:
        index, idf = broadcast_lookup.value
        counts, terms = TermMatrix.count(tokenized)
        positions = index.get_indexer(terms)
        in_vocab = np.flatnonzero(positions[counts.columns] >= 0)
        weights = counts.tfidf(idf[positions])
        entries = pa.StructArray.from_arrays(
            [
                pa.array(terms).take(counts.columns[in_vocab]),
                counts.values[in_vocab],
                weights.values[in_vocab],
            ],
            ["term", "term_count", "weight"],
        )
        return pa.ListArray.from_arrays(
            np.append(np.searchsorted(in_vocab, counts.starts), len(in_vocab)), entries
        )

    return documents.select(key_col, F.inline(vectorize(model_terms(F.col(text_col)))))
