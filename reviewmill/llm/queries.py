"""Queries that run the operators on a directory of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.llm import bpe
from reviewmill.llm.language_model import score_documents, train_language_model
from reviewmill.llm.near_duplicates import group_near_duplicates
from reviewmill.llm.neighbours import build_index, search_index
from reviewmill.llm.packing import pack_pieces
from reviewmill.llm.pii import pseudonymize
from reviewmill.llm.secret_scan import PATTERN_KINDS, find_secrets
from reviewmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reviewmill.llm.urls import UrlRule, classify_urls, label_by_rules, train_url_model
from reviewmill.queries.tables import table

log = logging.getLogger(__name__)

END_OF_DOCUMENT_ID = 1
PSEUDONYM_KEY_SETTING = "spark.reviewmill.pseudonymSecret"

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = bpe.resolve_tokenizer_path()
    decoded_df = bpe.decode(
        bpe.encode(table(spark, sf_dir, "documents"), tokenizer_path, packed=True),
        tokenizer_path,
    )
    return decoded_df.select(
        "doc_id",
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII values replaced."""
    pseudonymized_df = pseudonymize(
        table(spark, sf_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.selectExpr(
        "doc_id",
        "text",
        "bigint(size(pii)) AS n_pii",
        "array_join(pii.kind, ',') AS kinds",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rule-labelled pages."""
    pages_df = table(spark, sf_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, train_url_model(label_by_rules(pages_df, URL_RULES)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those detected by regex alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a trigram model trained on six of seven folds."""
    docs_df = table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, folds=7)
    model = train_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return the position of each piece."""
    pieces_df = pack_pieces(
        table(spark, sf_dir, "documents"),
        bpe.resolve_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings_df = table(spark, sf_dir, "embeddings")
    return search_index(
        build_index(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(table(spark, sf_dir, "documents")).drop("n_rows")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored_df = score_toxicity(
        table(spark, sf_dir, "documents"), fit_toxicity_model(spark, sf_dir)
    )
    hit_count = F.size("hits").cast("long").alias("n_hits")
    return scored_df.select(
        "doc_id",
        _in_fold(0, folds=5).alias("held_out"),
        "score",
        "predicted",
        hit_count,
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds for evaluation."""
    train_labels_df = table(spark, sf_dir, "labels").filter(~_in_fold(0, folds=5))
    return train_toxicity(table(spark, sf_dir, "documents"), train_labels_df)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read the pseudonymization key from the session config. The fallback key is deterministic but insecure."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return "public demonstration key"


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
