"""Expressions over the ``weak_label``, ``weak_label_status`` and ``human_label`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmill.functions.text import is_blank
from reviewmill.labels import HUMAN_LABELS, LABELED, NO_COMPLAINT


def has_status(status: str) -> Column:
    """Return whether the weak-labeling status equals ``status``."""
    return F.col("weak_label_status") == status


def is_complaint() -> Column:
    """Return whether the rules agreed on a label and that label is a complaint class."""
    return has_status(LABELED) & (F.col("weak_label") != NO_COMPLAINT)


def outcome() -> Column:
    """Return the weak label for labeled rows, otherwise the weak-labeling status."""
    return F.when(has_status(LABELED), F.col("weak_label")).otherwise(
        F.col("weak_label_status")
    )


def labels_agree() -> Column:
    """Return whether the weak label equals the human label, or false if either is null."""
    return F.coalesce(F.col("weak_label") == F.col("human_label"), F.lit(False))


def human_label_error() -> Column:
    """Return ``missing`` for a blank label, ``invalid`` if no allowed label matches exactly, otherwise null."""
    label = F.col("human_label")
    return F.when(is_blank(label), "missing").when(
        ~label.isin(*HUMAN_LABELS), "invalid"
    )
