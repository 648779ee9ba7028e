"""Classification metrics over the fixed model labels.

Spark counts rows by true and predicted class. This yields fewer than a hundred counts at any scale, from which the
metrics are computed on the driver. Classes that never occur are still included, and 0 / 0 is treated as 0.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe
from reviewmill.functions.literals import string_array
from reviewmill.labels import MODEL_LABELS

MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"

_SCORES_SCHEMA = "label string, precision double, recall double, f1 double, support long, predicted long, correct long"


class Scores(NamedTuple):
    """Metrics for one label, or an average across labels with their summed counts."""

    label: str
    precision: float
    recall: float
    f1: float
    support: int
    predicted: int
    correct: int

    @classmethod
    def from_counts(
        cls, label: str, support: int, predicted: int, correct: int
    ) -> "Scores":
        f1 = _safe_divide(2 * correct, support + predicted)
        return cls(
            label,
            _safe_divide(correct, predicted),
            _safe_divide(correct, support),
            f1,
            support,
            predicted,
            correct,
        )


@dataclass(frozen=True)
class Evaluation:
    """A confusion matrix and the metrics derived from it.

    ``counts`` has a row per true label and a column per predicted label. The last row and column hold all other values.
    """

    counts: np.ndarray
    correct: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str, prediction_col: str) -> "Evaluation":
        """Evaluate predictions against true labels in one pass. Null predictions count as incorrect."""
        return cls.from_cells(
            df.groupBy(*confusion_matrix_keys(label_col, prediction_col))
            .count()
            .collect()
        )

    @classmethod
    def from_cells(cls, cells: Iterable[Iterable]) -> "Evaluation":
        """Build an evaluation from rows of ``confusion_matrix_keys`` values, each followed by its count."""
        counts = np.zeros((len(MODEL_LABELS) + 1,) * 2, np.int64)
        correct = 0
        for true_index, predicted_index, is_correct, count in cells:
            counts[true_index, predicted_index] += count
            correct += count if is_correct else 0
        return cls(counts, correct)

    def supported(self) -> "Evaluation":
        """Return the evaluation restricted to rows whose true label is a model label."""
        return Evaluation(
            np.pad(self.counts[:-1], ((0, 1), (0, 0))), int(self.counts[:-1].trace())
        )

    def __add__(self, other: "Evaluation") -> "Evaluation":
        """Combine two evaluations by summing their counts."""
        return Evaluation(self.counts + other.counts, self.correct + other.correct)

    @property
    def rows(self) -> int:
        return int(self.counts.sum())

    @property
    def accuracy(self) -> float:
        return _safe_divide(self.correct, self.rows)

    @property
    def macro_f1(self) -> float:
        return self.averages()[0].f1

    def per_label(self) -> list[Scores]:
        support = self.counts.sum(axis=1)
        predicted = self.counts.sum(axis=0)
        correct = self.counts.diagonal()
        return [
            Scores.from_counts(
                label, int(support[index]), int(predicted[index]), int(correct[index])
            )
            for index, label in enumerate(MODEL_LABELS)
        ]

    def averages(self) -> list[Scores]:
        """Return the macro and support-weighted averages of the per-label scores."""
        _, precision, recall, f1, support, predicted, correct = zip(
            *self.per_label(), strict=True
        )
        weightings = {MACRO_AVERAGE: [1] * len(support), WEIGHTED_AVERAGE: support}
        totals = (sum(support), sum(predicted), sum(correct))
        return [
            Scores(
                name,
                *(
                    _safe_divide(np.dot(score, weights), sum(weights))
                    for score in (precision, recall, f1)
                ),
                *totals,
            )
            for name, weights in weightings.items()
        ]

    def report(self) -> dict:
        """Return the per-label scores, averages and accuracy as a JSON-serializable dict."""
        scores = {
            label: {
                "precision": precision,
                "recall": recall,
                "f1-score": f1,
                "support": support,
            }
            for label, precision, recall, f1, support, *_ in self.per_label()
            + self.averages()
        }
        return scores | {"accuracy": self.accuracy}

    def report_text(self) -> str:
        """Format the classification report as a plain-text table."""
        header = (
            f"{'':>18}{'precision':>11}{'recall':>11}{'f1-score':>11}{'support':>14}"
        )
        lines = [
            f"{row.label:>18}{row.precision:11.4f}{row.recall:11.4f}{row.f1:11.4f}{row.support:14d}"
            for row in self.per_label() + self.averages()
        ]
        return "\n".join(
            [
                header,
                *lines,
                f"{'accuracy':>18}{self.accuracy:33.4f}{self.rows:14d}",
                "",
            ]
        )

    def confusion(self) -> dict:
        """Return the confusion matrix over the model labels as a JSON-serializable dict."""
        return {"labels": list(MODEL_LABELS), "matrix": self.counts[:-1, :-1].tolist()}

    def scores_frame(
        self, spark: SparkSession, with_averages: bool = False
    ) -> DataFrame:
        """Return the scores as a DataFrame, with the overall accuracy on every row."""
        scores = self.per_label() + (self.averages() if with_averages else [])
        return create_local_dataframe(
            spark,
            [(*row, self.accuracy) for row in scores],
            f"{_SCORES_SCHEMA}, accuracy double",
        )

    def confusion_frame(self, spark: SparkSession) -> DataFrame:
        """Return a row per true label, with a count per predicted label and one for null or unknown predictions."""
        columns = ", ".join(
            f"{label.lower()} long" for label in (*MODEL_LABELS, "no_prediction")
        )
        rows = [
            (index + 1, label, *self.counts[index].tolist())
            for index, label in enumerate(MODEL_LABELS)
        ]
        return create_local_dataframe(
            spark, rows, f"position int, true_label string, {columns}"
        )


def filter_supported_annotations(annotations: DataFrame) -> DataFrame:
    """Keep the annotations whose human label is one of the model's classes."""
    return annotations.filter(F.col("human_label").isin(*MODEL_LABELS))


def confusion_matrix_keys(label_col: str, prediction_col: str) -> list[Column]:
    """Return the grouping keys for a confusion matrix: both label indices and whether the labels are equal."""
    is_correct = F.col(label_col) == F.col(prediction_col)
    return [
        _label_index(label_col).alias("truth"),
        _label_index(prediction_col).alias("prediction"),
        is_correct.alias("same"),
    ]


def _label_index(column: str) -> Column:
    """Return the label's index in ``MODEL_LABELS``, or -1 if it is null or unknown."""
    return F.zeroifnull(F.array_position(string_array(MODEL_LABELS), F.col(column))) - 1


def _safe_divide(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator else 0.0
