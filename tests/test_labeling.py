from dataclasses import astuple

from reviewmill.bounded import create_local_dataframe
from reviewmill.labels import ABSTAIN, CONFLICT, LABELED
from reviewmill.operators.labeling import add_weak_labels
from reviewmill.queries.tables import load_current_rules
from reviewmill.rules import DEFAULT_RULES, Rule, RuleSet
from reviewmill.schemas import LABEL_RULE_SCHEMA
from tests.compare import assert_same_rows

TEXT_AND_RATING_SCHEMA = "cleaned_review_text string, rating double"


def assert_labels(spark, cases, rules=DEFAULT_RULES):
    assert_same_rows(
        add_weak_labels(
            create_local_dataframe(
                spark, [case[:2] for case in cases], TEXT_AND_RATING_SCHEMA
            ),
            rules,
        ),
        cases,
    )


def test_default_rules_match_rule_table(spark, sf_dir):
    assert list(load_current_rules(spark, sf_dir)) == list(DEFAULT_RULES)


def test_phrases_match_as_case_insensitive_substrings(spark):
    assert_labels(
        spark,
        [
            (f"x{rule.phrase.upper()}x", 5.0, rule.label, LABELED)
            for rule in DEFAULT_RULES
        ],
    )


def test_no_complaint_label_requires_minimum_rating(spark):
    labeled_cases = [
        ("No issues", rating, "NO_COMPLAINT", LABELED)
        for rating in (4.0, 5.0, float("nan"))
    ]
    assert_labels(
        spark,
        labeled_cases
        + [("No issues", rating, None, ABSTAIN) for rating in (None, 0.0, 3.9)],
    )


def test_label_is_assigned_only_when_matching_rules_agree(spark):
    assert_labels(
        spark,
        [
            (None, 5.0, None, ABSTAIN),
            ("It is blue", 1.0, None, ABSTAIN),
            ("It doesn\N{RIGHT SINGLE QUOTATION MARK}t work", 1.0, None, ABSTAIN),
            ("Won't charge and stopped working", None, "FUNCTIONALITY", LABELED),
            ("Too tight, and the hinge broke", 1.0, None, CONFLICT),
            ("Works great but too loose", 5.0, None, CONFLICT),
            ("Works great but too loose", 3.0, "FIT_COMPATIBILITY", LABELED),
        ],
    )


def test_relabeling_overwrites_columns_in_place(spark):
    schema = f"weak_label string, weak_label_status string, {TEXT_AND_RATING_SCHEMA}"
    stale_df = create_local_dataframe(
        spark, [("SHIPPING", CONFLICT, "Fell apart", 1.0)], schema
    )
    assert_same_rows(
        add_weak_labels(stale_df), [("BUILD_QUALITY", LABELED, "Fell apart", 1.0)]
    )


def test_empty_rule_set_abstains(spark):
    assert_labels(spark, [("Fell apart", 1.0, None, ABSTAIN)], RuleSet([]))


def test_labeling_scales_to_a_thousand_rules(spark):
    rules = RuleSet(
        Rule(n, f"LABEL_{n % 7}", f"code{n}.", n % 5 or None) for n in range(1000)
    )
    cases = [
        ("code995.", 1.0, "LABEL_1", LABELED),
        ("code999.", 1.0, None, ABSTAIN),
        ("code1. code5.", 1.0, None, CONFLICT),
    ]
    assert_labels(spark, cases, rules)


def test_adding_ten_thousand_rules_changes_only_matching_reviews(spark):
    extra_rules = [
        (1000 + n, "SHIPPING", f"parcel {n}!", n % 5 or None) for n in range(10_001)
    ]
    rules = RuleSet.from_table(
        create_local_dataframe(
            spark, [*map(astuple, DEFAULT_RULES), *extra_rules], LABEL_RULE_SCHEMA
        )
    )
    texts = [
        None,
        "Works great",
        "It stopped working and the hinge broke",
        "PARCEL 10000!",
        "parcel 9999!",
    ]
    rows = [(text, rating) for text in texts for rating in (None, 1.0, 5.0)]
    reviews_df = create_local_dataframe(
        spark, rows, "cleaned_review_text string, rating double"
    )
    changed_rows = {*add_weak_labels(reviews_df, rules).collect()} - {
        *add_weak_labels(reviews_df).collect()
    }
    assert changed_rows == {
        (*row, "SHIPPING", LABELED) for row in (*rows[9:12], rows[14])
    }
