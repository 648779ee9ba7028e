"""A batch of documents as a sparse matrix, for the arithmetic that runs inside tasks."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmill.functions.text import tokens

# The intercept is handled as a term of every document. No token has brackets, and they sort before all that do occur.
INTERCEPT = "(intercept)"


def model_terms(text: Column) -> Column:
    """The intercept and a text's tokens, separated by spaces: one string is cheaper to hand to Python than many."""
    return F.concat_ws(" ", F.lit(INTERCEPT), tokens(text))


def columns_to_lists(values: np.ndarray) -> pa.ListArray:
    """A classes × n array as n lists."""
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(values)), values.T.ravel()
    )


@dataclass(frozen=True)
class TermMatrix:
    """Compressed sparse rows: a row per document, starting with the intercept, and a column per term of the batch."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def count(cls, documents: pa.Array) -> tuple["TermMatrix", np.ndarray]:
        """Term counts of ``model_terms`` strings, and the term of each column.

        Columns are in alphabetical order, so a document's sums don't depend on its neighbours in the batch.
        """
        listed = pc.split_pattern(documents, " ")
        encoded = listed.flatten().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        columns = np.argsort(order)[encoded.indices.to_numpy()]
        rows = listed.value_parent_indices().to_numpy()
        cells, counts = np.unique(rows * len(order) + columns, return_counts=True)
        columns = (cells % len(order)).astype(np.int32)
        matrix = cls(
            np.flatnonzero(columns == 0), columns, counts.astype(np.int32), len(order)
        )
        return matrix, encoded.dictionary.take(order).to_numpy(zero_copy_only=False)

    def tfidf(self, idf: np.ndarray) -> "TermMatrix":
        """Counts turned into unit-length TF-IDF rows. Terms with an idf of 0 are ignored; the intercept stays 1."""
        values = self.values * idf[self.columns]
        lengths = np.sqrt(np.add.reduceat(values**2, self.starts))
        values /= self.per_entry(np.where(lengths > 0, lengths, 1.0))
        values[self.starts] = 1.0
        return replace(self, values=values)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """From a classes × columns array, the classes × documents array of weighted sums."""
        columns = self.columns.astype(np.intp)
        values = self.values.astype(np.float64)
        return np.stack(
            [
                np.add.reduceat(row.take(columns) * values, self.starts)
                for row in weights
            ]
        )

    def column_sums(self, factors: np.ndarray) -> np.ndarray:
        """From a classes × documents array, the classes × columns array of weighted sums."""
        columns = self.columns.astype(np.intp)
        values = self.values.astype(np.float64)
        return np.stack(
            [
                np.bincount(columns, self.per_entry(row) * values, self.width)
                for row in factors
            ]
        )

    def per_entry(self, per_document: np.ndarray) -> np.ndarray:
        """Each document's value, repeated for each of its entries."""
        return np.repeat(per_document, np.diff(self.starts, append=len(self.columns)))
