"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewmill.bounded import create_local_dataframe

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Twice the SAME text",
    "Twice the SAME text",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße ﬁn ǅ Ⅷ ½ ²",
    "日本語のテキスト 한국어 😀👍🏽 \u00a0no\u2003break\u0085next\u2028line\x1c\x00\ufeff",
    "it's they'RE we'll !'s ''s 12,345.6<|endoftext|>x <|startoftext|> <|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ....................... abababababababa",
]


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df, column_names):
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def read_document_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
