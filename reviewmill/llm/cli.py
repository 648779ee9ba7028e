"""Run a text operator with Parquet input and output. Model training and inference are separate jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reviewmill.llm.bpe import decode, encode
from reviewmill.llm.fingerprints import add_fingerprints
from reviewmill.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from reviewmill.llm.near_duplicates import drop_near_duplicates
from reviewmill.llm.neighbours import build_index, search_index
from reviewmill.llm.packing import pack_sequences
from reviewmill.llm.pii import pseudonymize
from reviewmill.llm.secret_scan import find_secrets
from reviewmill.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from reviewmill.llm.urls import classify_urls, train_url_model
from reviewmill.session import build_session
from reviewmill.sources.parquet import read_dataset
from reviewmill.sources.publishing import publish
from reviewmill.sources.storage import Storage

log = logging.getLogger(__name__)

_PATH = {"required": True, "metavar": "PATH"}

_OPTIONS = {
    "input": _PATH | {"nargs": "+", "help": "Parquet files, folders or globs"},
    "output": _PATH | {"help": "the folder to publish"},
    "labels": _PATH | {"help": "a Parquet table of labels"},
    "model": _PATH | {"help": "the output of the training job"},
    "index": _PATH | {"help": "the output of the index job"},
    "key-file": _PATH | {"help": "a text file that holds the secret key"},
    "tokenizer": _PATH
    | {"help": "a byte-level BPE tokenizer in JSON, on this machine"},
    "end-id": {
        "type": int,
        "required": True,
        "help": "the token that follows each document",
    },
    "capacity": {"type": int, "default": 2048, "help": "the tokens in a full sequence"},
    "threshold": {
        "type": float,
        "default": 0.5,
        "help": "the lowest score that is dropped",
    },
    "order": {"type": int, "default": 3, "help": "the words in the longest n-grams"},
    "neighbours": {
        "type": int,
        "default": 20,
        "help": "how many to find for each query",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reviewmill").setLevel(logging.INFO)
    spark = build_session(f"reviewmill-{arguments.job}", arguments.master)
    result_df = arguments.run(read_dataset(spark, arguments.input), arguments)
    if result_df is not None:
        log.info(
            "Published %d rows at %s",
            publish(result_df, arguments.output).count(),
            arguments.output,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewmill.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str,
        handler: Callable[[DataFrame, argparse.Namespace], DataFrame | None],
        *options: str,
    ) -> None:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in ("input", "output", *options):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])

    add_job("train-toxicity", _train_toxicity, "labels")
    add_job("drop-toxic", _drop_toxic, "model", "threshold")
    add_job("drop-near-duplicates", _drop_near_duplicates)
    add_job("pseudonymize", _pseudonymize, "key-file")
    add_job("find-secrets", _find_secrets)
    add_job("fingerprint", _fingerprint)
    add_job("judge-urls", _judge_urls, "labels")
    add_job("train-language-model", _train_language_model, "order")
    add_job("perplexity", _perplexity, "model")
    add_job("index", _index)
    add_job("search", _search, "index", "neighbours")
    add_job("encode", _encode, "tokenizer")
    add_job("decode", _decode, "tokenizer")
    add_job("pack", _pack, "tokenizer", "end-id", "capacity")
    return parser


def _train_toxicity(docs: DataFrame, arguments: argparse.Namespace) -> None:
    """Train a toxicity lexicon from documents and their labels (doc_id, toxic)."""
    train_toxicity(docs, read_dataset(docs.sparkSession, arguments.labels)).save(
        docs.sparkSession, arguments.output
    )


def _drop_toxic(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Drop documents that a saved model classifies as toxic."""
    return drop_toxic(
        docs,
        ToxicityModel.load(docs.sparkSession, arguments.model),
        arguments.threshold,
    )


def _drop_near_duplicates(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def _pseudonymize(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return pseudonymize(
        docs, Storage(docs.sparkSession).read_text(arguments.key_file).strip()
    )


def _find_secrets(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Add the spans of credentials detected in each document."""
    return find_secrets(docs)


def _fingerprint(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Add a fingerprint of each document's paragraphs."""
    return add_fingerprints(docs)


def _judge_urls(pages: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Classify each URL as allowed or blocked using a tree model trained on labels (url, blocked)."""
    return classify_urls(
        pages, train_url_model(read_dataset(pages.sparkSession, arguments.labels))
    )


def _train_language_model(docs: DataFrame, arguments: argparse.Namespace) -> None:
    """Train a Kneser-Ney language model on the documents."""
    train_language_model(docs, arguments.order, path=arguments.output)


def _perplexity(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Score each document with a saved language model."""
    return score_documents(docs, LanguageModel.load(docs.sparkSession, arguments.model))


def _index(vectors: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Build a graph-based nearest-neighbour index from (vec_id, embedding) rows."""
    return build_index(vectors)


def _search(queries: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Find the nearest indexed neighbours of each (vec_id, embedding) query, excluding its own id."""
    return search_index(
        read_dataset(queries.sparkSession, arguments.index),
        queries,
        arguments.neighbours,
    )


def _encode(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Add each document's token ids."""
    return encode(docs, arguments.tokenizer)


def _decode(rows: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Add the text decoded from each row's token ids."""
    return decode(rows, arguments.tokenizer)


def _pack(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_sequences(
        docs, arguments.tokenizer, arguments.end_id, arguments.capacity
    )
