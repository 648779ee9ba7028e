"""Build packed training sequences from raw documents: filter toxicity, deduplicate, pseudonymize PII and pack.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Null and empty texts pass through, duplicate rows are removed by the second stage, and an
empty table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.llm.bpe import resolve_tokenizer_path
from reviewmill.llm.near_duplicates import drop_near_duplicates
from reviewmill.llm.packing import pack_sequences
from reviewmill.llm.pii import pseudonymized_text
from reviewmill.llm.queries import (
    END_OF_DOCUMENT_ID,
    get_pseudonym_key,
    fit_toxicity_model,
)
from reviewmill.llm.toxicity import drop_toxic
from reviewmill.queries.tables import table
from reviewmill.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Texts without words are kept."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows without an id or without words are kept."""
    return drop_near_duplicates(docs)


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` if present. All rows and null texts are preserved."""
    masked_df = docs.withColumn(
        "text", pseudonymized_text(F.col("text"), get_pseudonym_key(spark))
    )
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences of up to 2,048 tokens. Empty text emits only the end-of-document id."""
    return pack_sequences(docs, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", pseudonymize_pii),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared workspace."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
