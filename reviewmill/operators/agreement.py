"""Evaluation of weak labels against human annotations."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.functions.identity import DEFAULT_SEED
from reviewmill.functions.measures import window_sum
from reviewmill.functions.outcomes import has_status, labels_agree, outcome
from reviewmill.labels import HUMAN_LABELS, LABELED
from reviewmill.operators.joins import join_null_safe
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.rules import RuleSet


def human_labels_by_status(merged: DataFrame) -> DataFrame:
    """Count human labels by weak label status (labeled, abstain or conflict). Labels are not normalized."""
    counts = (
        merged.where(F.isnotnull("human_label"))
        .groupBy("weak_label_status", "human_label")
        .agg(F.count("*").alias("annotations"))
    )
    report = counts
    for key, name in (
        ("weak_label_status", "status_total"),
        ("human_label", "label_total"),
    ):
        report = join_null_safe(
            report,
            counts.groupBy(key).agg(F.sum("annotations").alias(name)),
            [key],
            "left",
        )
    return report.withColumn(
        "share_of_status", F.col("annotations") / F.col("status_total")
    )


def precision_by_label(merged: DataFrame) -> DataFrame:
    """Compute per-label and overall precision: the share of LABELED annotations whose weak and human labels agree."""
    return (
        merged.where(has_status(LABELED))
        .groupBy("weak_label")
        .agg(F.count("*").alias("total"), F.count_if(labels_agree()).alias("correct"))
        .withColumn("precision", F.col("correct") / F.col("total"))
        .withColumn("overall_agreement", window_sum("correct") / window_sum("total"))
        .where(F.isnotnull("weak_label"))
    )


def precision_intervals(
    merged: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each weak label's precision.

    The number of correct rows in a resample is binomial, so it is drawn from the counts without resampling rows.
    """
    tail_prob = (1 - confidence) / 2

    @F.pandas_udf("precision_low double, precision_high double")
    def bootstrap_interval(
        labels: pd.Series, totals: pd.Series, precisions: pd.Series
    ) -> pd.DataFrame:
        bounds = []
        for label, n, precision in zip(labels, totals, precisions, strict=True):
            rng = np.random.default_rng(zlib.crc32(f"{seed}/{label}".encode()))
            bounds.append(
                np.quantile(
                    rng.binomial(n, precision, num_resamples) / n,
                    [tail_prob, 1 - tail_prob],
                )
            )
        return pd.DataFrame(bounds, columns=["precision_low", "precision_high"])

    return (
        precision_by_label(merged)
        .withColumn("interval", bootstrap_interval("weak_label", "total", "precision"))
        .select("weak_label", "total", "correct", "precision", "interval.*")
    )


def estimate_prevalence(
    labeled: DataFrame, annotations: DataFrame, rules: RuleSet
) -> DataFrame:
    """Compute each human label's share of the sample and estimate its share of the corpus.

    Annotation sheets oversample rare labels. Post-stratification corrects for this by weighting each annotation by
    its stratum's corpus count divided by its annotation count. Strata missing from either side are excluded from
    the estimate.
    """
    corpus = labeled.groupBy(outcome().alias("stratum")).agg(
        F.count("*").alias("corpus_rows")
    )
    sample = (
        add_weak_labels(
            annotations.where(F.col("human_label").isin(*HUMAN_LABELS)), rules
        )
        .groupBy(outcome().alias("stratum"), "human_label")
        .count()
        .join(corpus, "stratum", "left")
        .withColumn(
            "stands_for",
            F.col("count") / window_sum("count", "stratum") * F.col("corpus_rows"),
        )
        .groupBy("human_label")
        .agg(
            F.sum("count").alias("sample_rows"), F.sum("stands_for").alias("stands_for")
        )
    )
    labels = create_local_dataframe(
        labeled.sparkSession, [[label] for label in HUMAN_LABELS], "human_label string"
    )
    return (
        labels.join(sample, "human_label", "left")
        .fillna(0)
        .select(
            "human_label",
            "sample_rows",
            F.try_divide("sample_rows", window_sum("sample_rows")).alias(
                "sample_share"
            ),
            F.try_divide("stands_for", window_sum("stands_for")).alias(
                "estimated_share"
            ),
        )
    )


def relabel(labeled: DataFrame, rules: RuleSet) -> DataFrame:
    """Relabel rows with ``rules``, adding old_label, old_status and a ``changed`` flag set if either differs."""
    with_old_labels = labeled.withColumns(
        {"old_label": F.col("weak_label"), "old_status": F.col("weak_label_status")}
    )
    is_unchanged = F.equal_null("weak_label", "old_label") & F.equal_null(
        "weak_label_status", "old_status"
    )
    return add_weak_labels(with_old_labels, rules).withColumn("changed", ~is_unchanged)
