"""Labeling rule diagnostics: coverage, conflicts, ablation and precision.

Inputs have the matched_rules and fired_rules columns from ``reviewmill.operators.labeling``. Reviews are
pre-aggregated by rule combination, which has low cardinality, and the metrics are computed from those counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.literals import string_array
from reviewmill.functions.measures import window_sum, total
from reviewmill.functions.outcomes import has_status
from reviewmill.labels import CONFLICT, HUMAN_LABELS, LABELED
from reviewmill.operators.labeling import (
    label_at,
    match_phrases,
    phrase_at,
    resolve_labels,
)
from reviewmill.rules import RuleSet

_WORD_CHARACTER = r"[\p{L}\p{N}']"


def explain_labels(corpus: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per review and fired label, with the phrases that triggered the label."""
    label_rules = F.filter(
        "fired_rules", lambda position: label_at(position, rules) == F.col("label")
    )
    return (
        corpus.withColumn("labels", F.array_distinct(_fired_labels(rules)))
        .withColumn("label", F.explode("labels"))
        .select(
            "review_id",
            "label",
            F.array_distinct(
                F.transform(label_rules, lambda position: phrase_at(position, rules))
            ).alias("phrases"),
            F.size("labels").alias("labels_fired"),
        )
    )


def compute_coverage(corpus: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each rule's coverage, hits by label status, and matches blocked by its rating threshold."""
    has_fired = F.array_contains("fired_rules", F.col("position"))
    counts = _aggregate_by_rule(
        corpus.groupBy("matched_rules", "fired_rules", "weak_label_status").count(),
        "matched_rules",
        hits=total("count", has_fired),
        labeled_hits=total("count", has_fired & has_status(LABELED)),
        conflict_hits=total("count", has_fired & has_status(CONFLICT)),
        rating_blocked=total("count", ~has_fired),
        reviews=total("count", F.col("is_first")),
    )
    report = _fill_missing_rules(counts, rules, overall="reviews")
    return report.withColumn("coverage", F.try_divide("hits", "reviews")).drop(
        "reviews"
    )


def compute_ablation(corpus: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute a leave-one-out ablation: the labels lost and conflicts resolved by removing each rule.

    One pass covers all rules, since a review changes only if it loses the only rule that fired for one of its labels.
    """
    labels = _fired_labels(rules)
    other_labels = F.array_remove(labels, label_at(F.col("position"), rules))
    is_only_rule_for_label = F.size(other_labels) == F.size("fired_rules") - 1
    counts = _aggregate_by_rule(
        corpus.groupBy("fired_rules", "weak_label_status").count(),
        "fired_rules",
        labels_lost=total("count", F.size("fired_rules") == 1),
        conflicts_resolved=total(
            "count",
            is_only_rule_for_label & (F.size(F.array_distinct(other_labels)) == 1),
        ),
        labeled=total("count", F.col("is_first") & has_status(LABELED)),
    )
    labeled_without = (
        F.col("labeled") - F.col("labels_lost") + F.col("conflicts_resolved")
    )
    report = _fill_missing_rules(counts, rules, overall="labeled")
    return report.withColumn("labeled_without", labeled_without).drop("labeled")


def find_conflict_pairs(corpus: DataFrame, rules: RuleSet) -> DataFrame:
    """Find pairs of labels that fire on the same reviews, with their Jaccard similarity."""
    label_a = F.col("label_a")
    label_b = F.col("label_b")
    # Self-pairs provide each label's total review count.
    pairs = (
        corpus.groupBy("fired_rules")
        .count()
        .withColumn("labels", F.array_distinct(_fired_labels(rules)))
        .withColumn("label_a", F.explode("labels"))
        .withColumn(
            "label_b", F.explode(F.filter("labels", lambda label: label >= label_a))
        )
        .groupBy(label_a, label_b)
        .agg(
            total("count").alias("both_reviews"),
            total("count", F.size("labels") == 2).alias("only_pair_reviews"),
        )
    )
    pair_count = F.col("both_reviews")
    label_count = F.when(label_a == label_b, pair_count)
    return (
        pairs.withColumns(
            {
                "a_reviews": window_sum(label_count, "label_a"),
                "b_reviews": window_sum(label_count, "label_b"),
            }
        )
        .filter(label_a < label_b)
        .withColumn(
            "overlap",
            pair_count / (F.col("a_reviews") + F.col("b_reviews") - pair_count),
        )
    )


def compute_rule_precision(annotations: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each rule's precision against human labels, and the most common human label when it is wrong."""
    labeled = resolve_labels(
        match_phrases(
            annotations.filter(F.col("human_label").isin(*HUMAN_LABELS)), rules
        ),
        rules,
    )
    is_correct = F.col("human_label") == label_at(F.col("position"), rules)
    confusion_sort_key = F.when(~is_correct, F.struct(-F.col("count"), "human_label"))
    counts = (
        labeled.select(F.explode("fired_rules").alias("position"), "human_label")
        .groupBy("position", "human_label")
        .count()
        .groupBy("position")
        .agg(
            total("count").alias("hits"),
            total("count", is_correct).alias("correct"),
            (total("count", is_correct) / total("count")).alias("precision"),
            F.min_by("human_label", confusion_sort_key).alias("top_confusion"),
        )
    )
    report = rules.to_frame(annotations.sparkSession).join(counts, "position", "left")
    return report.fillna(0, ["hits", "correct"]).drop("position")


def suggest_phrases(
    corpus: DataFrame, rules: RuleSet, min_reviews: int = 5, min_purity_pct: int = 80
) -> DataFrame:
    """Suggest bigrams and trigrams that are associated with one weak label and also occur where the rules abstain.

    The corpus must include cleaned_review_text. Phrases containing an existing rule's phrase are excluded as redundant.
    """

    def extract_ngrams(n: int) -> Column:
        # Capture inside a lookahead to allow overlapping matches.
        pattern = (
            f"(?<!{_WORD_CHARACTER})(?=({' '.join([_WORD_CHARACTER + '++'] * n)}))"
        )
        return F.regexp_extract_all(F.lower("cleaned_review_text"), F.lit(pattern), 1)

    labeled_count = F.when(F.isnotnull("weak_label"), F.col("count"))
    agreeing_count = F.col("agreeing_reviews")
    total_labeled = F.col("labeled_reviews")
    is_covered = F.exists(
        string_array(rule.phrase for rule in rules),
        lambda existing: F.col("phrase").contains(existing),
    )
    return (
        corpus.filter(~has_status(CONFLICT))
        .select(
            "weak_label",
            F.explode(F.array_union(extract_ngrams(2), extract_ngrams(3))).alias(
                "phrase"
            ),
        )
        .groupBy("phrase", "weak_label")
        .count()
        .groupBy("phrase")
        .agg(
            F.max_by("weak_label", F.struct(labeled_count, "weak_label")).alias(
                "label"
            ),
            F.sum(labeled_count).alias("labeled_reviews"),
            F.max(labeled_count).alias("agreeing_reviews"),
            (F.max(labeled_count) / F.sum(labeled_count)).alias("purity"),
            total("count", F.isnull("weak_label")).alias("abstained_reviews"),
        )
        .filter(
            (agreeing_count >= min_reviews)
            & (100 * agreeing_count >= min_purity_pct * total_labeled)
        )
        .filter((F.col("abstained_reviews") > 0) & ~is_covered)
    )


def _fired_labels(rules: RuleSet) -> Column:
    return F.transform("fired_rules", lambda position: label_at(position, rules))


def _aggregate_by_rule(
    combinations: DataFrame, positions_col: str, **aggregates: Column
) -> DataFrame:
    """Explode rule combinations and aggregate by rule position. Empty combinations get a null position.

    ``is_first`` flags one row per combination, so aggregates can avoid double-counting reviews.
    """
    return (
        combinations.select(
            "*", F.posexplode_outer(positions_col).alias("index", "position")
        )
        .withColumn("is_first", F.zeroifnull("index") == 0)
        .groupBy("position")
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )


def _fill_missing_rules(counts: DataFrame, rules: RuleSet, overall: str) -> DataFrame:
    """Add zero-filled rows for missing rules, and replace the ``overall`` column with its sum over all positions."""
    return (
        rules.to_frame(counts.sparkSession)
        .join(counts, "position", "full")
        .fillna(0, counts.columns[1:])
        .withColumn(overall, window_sum(overall))
        .filter(F.isnotnull("position"))
        .drop("position")
    )
