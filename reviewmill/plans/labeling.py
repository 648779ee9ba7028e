"""Weak labeling job: build the labeled table from the processed table and log a summary for manual review."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from reviewmill.bounded import count_by
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.operators.sampling import sample_label_examples
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.sources.parquet import Source, read_dataset
from reviewmill.sources.publishing import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelingResult:
    """The published reviews, their counts by status and label, and sampled examples."""

    reviews: DataFrame
    by_status: Counter[str]
    by_label: dict[str, int]
    examples: list[Row]


def publish_labeled(
    spark: SparkSession,
    processed: Source,
    output: str,
    sample_size: int = 10,
    rules: RuleSet = DEFAULT_RULES,
) -> LabelingResult:
    """Publish the reviews with weak labels and summarize the output, sampling ``sample_size`` examples per label."""
    reviews = publish(add_weak_labels(read_dataset(spark, processed), rules), output)
    by_status, by_label = Counter(), {}
    outcome_counts = count_by(
        reviews, "weak_label_status", "weak_label", limit=len(rules.labels) + 2
    )
    for (status, label), row_count in outcome_counts.items():
        by_status[status] += row_count
        if label is not None:
            by_label[label] = row_count
    examples = (
        sorted(sample_label_examples(reviews, sample_size).collect())
        if sample_size
        else []
    )

    log.info(
        "Labeled reviews written: %d, with schema %s",
        by_status.total(),
        reviews.schema.simpleString(),
    )
    log.info("By status: %s; by label: %s", dict(by_status.most_common()), by_label)
    for example in examples:
        log.info(
            "Example of %s, rated %s: %s",
            example.weak_label,
            example.rating,
            example.cleaned_review_text,
        )
    return LabelingResult(reviews, by_status, by_label, examples)
