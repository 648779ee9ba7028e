"""Rule-based weak labeling: assign a label when the fired rules agree, otherwise record an abstention or conflict."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.functions.literals import sql_string, string_array
from reviewmill.functions.text import has_text
from reviewmill.labels import ABSTAIN, CONFLICT, LABELED
from reviewmill.operators.dedupe import PRECEDENCE, keep_best_per_key, with_precedence
from reviewmill.operators.preprocess import add_row_features
from reviewmill.rules import DEFAULT_RULES, RuleSet
from reviewmill.schemas import (
    CANONICAL_REVIEW_SCHEMA,
    conform_to_schema,
    require_columns,
)

_NO_MATCH = -1
_MIN_KEYWORD_LENGTH = 3

# Up to this many rules compile to individual expressions, which is fastest. Larger sets use an equivalent array loop.
_MAX_COMPILED_RULES = 200


def add_weak_labels(reviews: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add or replace weak_label and weak_label_status, judging by cleaned_review_text and rating.

    The status is LABELED if the rules that fire all have one label, ABSTAIN if none fires, and else CONFLICT.
    Only LABELED rows have a weak label. Nothing is shuffled, and streams work too.
    """
    require_columns(
        reviews.columns, ["cleaned_review_text", "rating"], "the reviews to label"
    )
    return resolve_labels(match_phrases(reviews, rules), rules).drop(
        "matched_rules", "fired_rules"
    )


def label_corpus(reviews: DataFrame, rules: RuleSet, *extra_cols: str) -> DataFrame:
    """Compute weak labels directly from canonical reviews, for reports that need only a few ``extra_cols``.

    Returns the same rows as preprocessing followed by labeling. Phrases are matched before deduplication, so the
    text is not shuffled unless requested. Also returns review_id, rating, matched_rules and fired_rules.
    """
    ranked = with_precedence(
        conform_to_schema(reviews, CANONICAL_REVIEW_SCHEMA, "the canonical reviews")
    )
    projected = match_phrases(add_row_features(ranked), rules).select(
        "review_id",
        "rating",
        "matched_rules",
        *extra_cols,
        has_text(F.col("review_text")).alias("_usable"),
        PRECEDENCE,
    )
    return resolve_labels(
        keep_best_per_key(projected).filter("_usable").drop("_usable"), rules
    )


def match_phrases(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Add matched_rules: the ascending positions of the rules whose phrase occurs in the lowercased cleaned text.

    Phrases share words, so a few keywords act as a prefilter: a phrase is searched for only if its keyword is
    present. This halves the number of passes over the text.
    """
    phrases = [rule.phrase for rule in rules]
    if len(phrases) > _MAX_COMPILED_RULES:

        def find_matches(text: Column) -> Column:
            positions = F.transform(
                string_array(phrases),
                lambda phrase, i: F.when(text.contains(phrase), i),
            )
            return F.array_compact(positions)

        text_array = F.array(F.lower("cleaned_review_text"))
        return reviews.withColumn(
            "matched_rules", F.explode(F.transform(text_array, find_matches))
        )
    keywords = _select_keywords(phrases)
    flag_cols = {
        keyword: f"_has_keyword_{index}"
        for index, keyword in enumerate(dict.fromkeys(keywords))
    }
    flagged = reviews.withColumn(
        "_lowered", F.lower("cleaned_review_text")
    ).withColumns(
        {
            flag: F.expr(f"contains(_lowered, {sql_string(keyword)})")
            for keyword, flag in flag_cols.items()
        }
    )
    match_exprs = [
        f"if({flag_cols[keyword]} AND contains(_lowered, {sql_string(phrase)}), {position}, {_NO_MATCH})"
        for position, (phrase, keyword) in enumerate(
            zip(phrases, keywords, strict=True)
        )
    ]
    matched = F.array_remove(
        F.expr(f"array({', '.join(match_exprs) or _NO_MATCH})"), _NO_MATCH
    )
    # Exploding a one-element array stops Spark from inlining the whole search into every downstream label filter.
    return flagged.withColumn("matched_rules", F.explode(F.array(matched))).drop(
        "_lowered", *flag_cols.values()
    )


def resolve_labels(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Add fired_rules, weak_label and weak_label_status based on matched_rules and rating."""
    # Rules are sorted by label, so the fired rules agree if and only if the first and last have the same label.
    first, last = (
        label_at(array_fn("fired_rules"), rules)
        for array_fn in (F.array_min, F.array_max)
    )
    return reviews.withColumn("fired_rules", _fired_rules(rules)).withColumns(
        {
            "weak_label": F.when(first == last, first),
            "weak_label_status": F.when(first.isNull(), ABSTAIN)
            .when(first == last, LABELED)
            .otherwise(CONFLICT),
        }
    )


def label_at(position: Column, rules: RuleSet) -> Column:
    """Return the label of the rule at ``position``."""
    return F.get(string_array(rule.label for rule in rules), position)


def phrase_at(position: Column, rules: RuleSet) -> Column:
    """Return the phrase of the rule at ``position``."""
    return F.get(string_array(rule.phrase for rule in rules), position)


def _fired_rules(rules: RuleSet) -> Column:
    thresholds = [
        "NULL" if rule.min_rating is None else f"'{rule.min_rating}'" for rule in rules
    ]
    if len(thresholds) > _MAX_COMPILED_RULES:
        min_ratings = F.expr(f"CAST(array({', '.join(thresholds)}) AS ARRAY<DOUBLE>)")
        return F.filter(
            "matched_rules",
            lambda i: F.get(min_ratings, i).isNull()
            | (F.col("rating") >= F.get(min_ratings, i)),
        )
    positions_by_threshold = defaultdict(list)
    for position, rule in enumerate(rules):
        if rule.min_rating is not None:
            positions_by_threshold[rule.min_rating].append(position)
    fired = F.col("matched_rules")
    for threshold, positions in positions_by_threshold.items():
        fired = F.array_except(
            fired,
            F.when(F.col("rating") >= threshold, F.array()).otherwise(F.lit(positions)),
        )
    return fired


def _select_keywords(phrases: Sequence[str]) -> list[str]:
    """Greedily select a keyword per phrase so that few keywords cover them all, falling back to the phrase itself."""
    words = sorted(
        {
            word
            for phrase in phrases
            for word in phrase.split()
            if len(word) >= _MIN_KEYWORD_LENGTH
        }
    )
    phrases_by_word = {
        word: {phrase for phrase in phrases if word in phrase} for word in words
    }
    keywords = {}
    for word in sorted(
        words, key=lambda word: (-len(phrases_by_word[word]), -len(word))
    ):
        if len(uncovered := phrases_by_word[word] - keywords.keys()) > 1:
            keywords |= dict.fromkeys(uncovered, word)
    return [keywords.get(phrase, phrase) for phrase in phrases]
