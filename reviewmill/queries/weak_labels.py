"""Queries that apply and evaluate the phrase-based labeling rules."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import rule_analysis
from reviewmill.operators.agreement import relabel
from reviewmill.operators.complaints import count_labels
from reviewmill.operators.estimates import estimate_label_shares
from reviewmill.operators.labeling import label_corpus
from reviewmill.operators.preprocess import preprocess
from reviewmill.operators.sampling import sample_label_examples
from reviewmill.plans.labeling import publish_labeled
from reviewmill.queries.tables import load_current_rules, load_labeled_store, table
from reviewmill.rules import RuleSet
from reviewmill.sources.workspace import new_scratch_path


def label_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the processed reviews with a weak label, an abstention or a conflict."""
    processed = preprocess(table(spark, sf_dir, "ingested_reviews"))
    return publish_labeled(
        spark,
        processed,
        new_scratch_path(spark, "labeled"),
        rules=load_current_rules(spark, sf_dir),
    ).reviews


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and share of reviews for each status and weak label."""
    return count_labels(load_labeled_store(spark, sf_dir))


def label_inspection_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample ten random reviews per weak label for manual inspection."""
    return sample_label_examples(
        load_labeled_store(spark, sf_dir, "cleaned_review_text")
    )


def rule_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's matched labels and the phrases that triggered them."""
    return rule_analysis.explain_labels(*_load_corpus_and_rules(spark, sf_dir))


def rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each rule fires and how often that results in a label or a conflict."""
    return rule_analysis.compute_coverage(*_load_corpus_and_rules(spark, sf_dir))


def rule_conflict_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of labels that conflict on the same reviews."""
    return rule_analysis.find_conflict_pairs(*_load_corpus_and_rules(spark, sf_dir))


def rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labels lost and conflicts resolved by removing each rule individually."""
    return rule_analysis.compute_ablation(*_load_corpus_and_rules(spark, sf_dir))


def rule_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rule's precision against the human labels."""
    return rule_analysis.compute_rule_precision(
        table(spark, sf_dir, "human_labels"), load_current_rules(spark, sf_dir)
    )


def suggest_rule_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest rule phrases that are associated with one weak label and would cover current ABSTAIN reviews."""
    rules = load_current_rules(spark, sf_dir)
    corpus = label_corpus(
        table(spark, sf_dir, "ingested_reviews"), rules, "cleaned_review_text"
    )
    return rule_analysis.suggest_phrases(corpus, rules)


def relabel_with_current_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relabel the issued annotation sheets with the current rules and compare old and new weak labels."""
    relabeled = relabel(
        table(spark, sf_dir, "sheet_metadata"), load_current_rules(spark, sf_dir)
    )
    label_columns = ("old_label", "old_status", "weak_label", "weak_label_status")
    return relabeled.select(
        "sheet_id", "annotation_id", "review_id", *label_columns, "changed"
    )


def sampled_label_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the label distribution of all raw reviews from a 10% random sample."""
    return estimate_label_shares(
        table(spark, sf_dir, "raw_reviews"), load_current_rules(spark, sf_dir)
    )


def _load_corpus_and_rules(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, RuleSet]:
    rules = load_current_rules(spark, sf_dir)
    return label_corpus(table(spark, sf_dir, "ingested_reviews"), rules), rules
