"""Phrase-matching rules for weak supervision: a cheap but noisy source of training labels."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewmill.bounded import create_local_dataframe
from reviewmill.schemas import LABEL_RULE_SCHEMA, conform_to_schema


@dataclass(frozen=True)
class Rule:
    """Fires when the lowercased text contains ``phrase`` and the rating is at least ``min_rating``, if set."""

    rule_id: int
    label: str
    phrase: str
    min_rating: float | None = None


class RuleSet:
    """Rules sorted by label and phrase. Operators refer to a rule by its position in this order."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._rules = sorted(
            rules, key=lambda rule: (rule.label, rule.phrase, rule.rule_id)
        )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    @property
    def labels(self) -> list[str]:
        return sorted({rule.label for rule in self})

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "RuleSet":
        """Collect hand-written rules from a table. They are inlined in the query plan to avoid a join with reviews."""
        return cls(
            Rule(*row)
            for row in conform_to_schema(
                rules_df, LABEL_RULE_SCHEMA, "the label rules"
            ).collect()
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule with position, rule_id, label and phrase."""
        rows = [
            (position, rule.rule_id, rule.label, rule.phrase)
            for position, rule in enumerate(self)
        ]
        return create_local_dataframe(
            spark, rows, "position int, rule_id long, label string, phrase string"
        )


# Default phrases for each label. NO_COMPLAINT phrases also require a minimum rating.
_PHRASES_BY_LABEL = {
    "FUNCTIONALITY": (
        "stopped working",
        "not working",
        "doesn't work",
        "won't turn on",
        "won't charge",
        "not charging",
        "keeps disconnecting",
        "won't connect",
        "microphone doesn't work",
    ),
    "BUILD_QUALITY": (
        "headband cracked",
        "hinge broke",
        "ear pad fell off",
        "fell apart",
        "wire broke",
        "one earbud broke",
    ),
    "SHIPPING": (
        "arrived broken",
        "box damaged",
        "damaged box",
        "box was crushed",
        "missing packaging",
    ),
    "FIT_COMPATIBILITY": (
        "doesn't fit",
        "keeps falling out",
        "keep falling out",
        "start falling out",
        "starts falling out",
        "too tight",
        "too small",
        "too loose",
        "incompatible with",
        "not compatible with",
        "don't fit",
    ),
    "USABILITY_SETUP": (
        "no instructions",
        "instruction unclear",
        "can't setup",
        "pairing process is confusing",
        "instructions confusing",
        "setup confusing",
    ),
    "NO_COMPLAINT": (
        "works great",
        "great purchase",
        "no issues",
        "works perfectly",
        "awesome product",
        "seamless setup",
    ),
}
_MIN_RATINGS = {"NO_COMPLAINT": 4.0}

_LABELED_PHRASES = [
    (label, phrase)
    for label, phrases in _PHRASES_BY_LABEL.items()
    for phrase in phrases
]
DEFAULT_RULES = RuleSet(
    Rule(rule_id, label, phrase, _MIN_RATINGS.get(label))
    for rule_id, (label, phrase) in enumerate(_LABELED_PHRASES, 1)
)
