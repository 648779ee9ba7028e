"""Vocabulary drift between new reviews and the training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.measures import total
from reviewmill.functions.text import clean_text, has_text, tokens


def measure_drift(updates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each load's out-of-vocabulary text, token and term counts and its Jensen-Shannon divergence in bits.

    The vocabulary should be materialized. Texts are replaced by their digests before any shuffle. Common words skew
    the vocabulary join, but both sides are plain shuffles, so adaptive query execution splits the skewed partitions.
    """
    text = F.col("review_text")
    training_token_count = vocabulary.agg(total("occurrences")).first()[0]
    training_freqs = vocabulary.select(
        "term", (F.col("occurrences") / max(training_token_count, 1)).alias("q")
    )
    tokenized = updates.filter(has_text(text)).select(
        "loaded_at", "review_text", tokens(clean_text(text)).alias("terms")
    )

    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    text_terms = tokenized.withColumn("digest", digest).select(
        "digest", F.explode(F.array_distinct("terms")).alias("term")
    )
    matched_texts = (
        text_terms.join(training_freqs, "term", "left_semi")
        .select("digest", F.lit(True).alias("understood"))
        .distinct()
    )
    text_stats = (
        updates.groupBy("loaded_at", digest)
        .agg(F.count_if(has_text(text)).alias("copies"))
        .join(matched_texts, "digest", "left")
        .groupBy("loaded_at")
        .agg(
            total("copies").alias("texts"),
            total("copies", F.isnull("understood")).alias("unknown_texts"),
        )
    )

    term_counts = (
        tokenized.select("loaded_at", F.explode("terms").alias("term"))
        .groupBy("loaded_at", "term")
        .count()
    )
    load_totals = (
        term_counts.groupBy("loaded_at")
        .agg(F.sum("count").alias("tokens"))
        .hint("rebalance")
    )
    p = F.col("count") / F.col("tokens")
    q = F.zeroifnull("q")
    is_unknown = F.isnull("q")
    # Each training term missing from the load contributes its q. These sum to 1 minus the total q of the load's terms.
    contribution = (
        p * F.log2(2 * p / (p + q)) + F.zeroifnull(q * F.log2(2 * q / (p + q))) - q
    )
    divergence = F.least(
        F.greatest((1 + F.sum(contribution)) / 2, F.lit(0.0)), F.lit(1.0)
    )
    term_stats = (
        term_counts.join(training_freqs, "term", "left")
        .join(load_totals, "loaded_at")
        .groupBy("loaded_at", "tokens")
        .agg(
            total("count", is_unknown).alias("unknown_tokens"),
            F.count_if(is_unknown).alias("unknown_terms"),
            F.when(F.lit(training_token_count > 0), divergence).alias("divergence"),
        )
    )
    return text_stats.join(term_stats, "loaded_at", "left").fillna(
        0, ["tokens", "unknown_tokens", "unknown_terms"]
    )
