"""An interpolated modified Kneser-Ney n-gram model for perplexity scoring.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is appended. The model is kept
on shared storage as sorted hash arrays of raw counts; only its discounts and totals are held on the driver.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.llm.arrays import (
    SLICE_BYTES,
    hash_rows,
    lengths_to_offsets,
    iter_text_slices,
    sorted_unique,
)
from reviewmill.llm.frames import (
    estimate_num_shards,
    hash_shard_id,
    select_ids_and_texts,
    sanitize_text,
)
from reviewmill.llm.hash_arrays import ShardedHashTable, MemoryMappedTable
from reviewmill.llm.ngram_counts import (
    COUNT,
    EXTENSIONS,
    LOWER_ORDER_WIDTH,
    TOTAL,
    TokenBatch,
    count_ngrams,
    count_words,
)
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import new_scratch_path

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SUMMARY_COLUMNS = ("size_bytes", "entries", "total", "n1", "n2", "n3", "n4")

# Takes an n-gram order and sorted, distinct keys, and returns their values.
_LookupFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A model's table locations and global statistics. ``tables[0]`` holds the unigrams."""

    vocabulary: ShardedHashTable
    tables: Sequence[ShardedHashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    train_tokens: int
    distinct_tokens: int
    size_bytes: int

    @property
    def order(self) -> int:
        return len(self.tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model published at ``path``."""
        storage = Storage(spark)
        metadata = json.loads(storage.read_text(f"{path}/model.json"))
        vocabulary, *tables = _get_model_tables(
            storage.qualify(path), len(metadata["discounts"]), metadata.pop("shards")
        )
        return cls(vocabulary, tables, **metadata)


def train_language_model(
    docs: DataFrame, order: int = 3, shard_bytes: int = 6 << 20, path: str | None = None
) -> LanguageModel:
    """Train a model on all n-grams of the full texts and publish it at ``path``.

    Without a path, the model is written to scratch storage that lasts until the application ends.

    Each table gets one shard per ``shard_bytes`` of text, which bounds task memory. Null and empty texts contribute
    only an EOS token, and duplicate rows are all counted. With empty input, every token has probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    storage = Storage(spark)
    num_shards = estimate_num_shards(docs, shard_bytes)
    texts = docs.select(sanitize_text().alias("text"))
    path = path or new_scratch_path(spark, "language-model")
    with PublishedOutput(storage, path).replacing() as staging_path:
        vocabulary, *tables = _get_model_tables(
            storage.qualify(staging_path), order, num_shards
        )
        for table in (vocabulary, *tables):
            storage.make_folder(table.folder)
        count_words(texts, vocabulary)
        count_ngrams(texts, vocabulary, tables)

        vocab_stats, *ngram_stats = table_stats = _summarize_tables(
            spark, [vocabulary, *tables]
        )
        unigram_stats = ngram_stats[0]
        metadata = {
            "shards": num_shards,
            "discounts": [
                estimate_discounts(row.n1, row.n2, row.n3, row.n4)
                for row in ngram_stats
            ],
            "empty_context": (
                0,
                unigram_stats.total,
                unigram_stats.n1,
                unigram_stats.n2,
                unigram_stats.entries - unigram_stats.n1 - unigram_stats.n2,
            ),
            "train_tokens": vocab_stats.total,
            "distinct_tokens": vocab_stats.entries,
            "size_bytes": sum(row.size_bytes for row in table_stats),
        }
        storage.write_text(f"{staging_path}/model.json", json.dumps(metadata, indent=2))
    return LanguageModel.load(spark, path)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int = 8 << 30
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each document.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a unigram model with
    add-one smoothing. ``n_known`` counts the tokens seen in training. Out-of-vocabulary words share one class.

    If shared storage is mounted and the model fits in ``max_mapped_bytes``, every worker memory-maps it and no shuffle
    is needed. Otherwise n-grams are shuffled to their shards and the counts shuffled back, with identical results.

    Null and empty texts are scored as a single EOS token. Every row is scored regardless of length, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    add_package_to_worker_path(docs.sparkSession)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = MemoryMappedTable(model.vocabulary)
        tables = [MemoryMappedTable(table) for table in model.tables]
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _score_batch(
                    model,
                    batch[row_slice],
                    vocabulary,
                    lambda order, keys: tables[order - 1].look_up(keys),
                )

    if model.vocabulary.is_mounted and model.size_bytes <= max_mapped_bytes:
        scores = select_ids_and_texts(docs).mapInArrow(score_partition, _SCORES_SCHEMA)
    else:
        scores = _score_by_shuffle(select_ids_and_texts(docs), model)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    """Estimate Chen-Goodman discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _get_model_tables(
    model_dir: str, order: int, num_shards: int
) -> list[ShardedHashTable]:
    """Return a model's vocabulary table, followed by its n-gram tables for orders 1 to ``order``."""
    widths = [LOWER_ORDER_WIDTH] * (order - 1) + [1]
    tables = [
        ShardedHashTable(f"{model_dir}/order-{n}", num_shards, width)
        for n, width in enumerate(widths, 1)
    ]
    return [
        ShardedHashTable(f"{model_dir}/words", num_shards, width=2, whole_keys=True),
        *tables,
    ]


def _summarize_tables(spark: SparkSession, tables: Sequence[ShardedHashTable]) -> list:
    """Return each table's size in bytes, number of non-zero entries, total count, and count-of-counts for 1 to 4."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table_index, table in enumerate(tables):
                shard = table.open(shard_id)
                counts = shard.rows[-1 if table.whole_keys else COUNT][
                    shard.codes
                ].astype(np.int64)
                count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)
                stats = [
                    table_index,
                    shard.size_bytes,
                    count_of_counts[1:].sum(),
                    counts.sum(),
                    *count_of_counts[1:5],
                ]
                yield pa.record_batch(
                    [[int(stat)] for stat in stats], ["position", *_SUMMARY_COLUMNS]
                )

    schema = ", ".join(f"{name} long" for name in ("position", *_SUMMARY_COLUMNS))
    shard_stats = spark.range(tables[0].shards).mapInArrow(summarize_shards, schema)
    return sorted(
        shard_stats.groupBy("position")
        .agg(*(F.sum(name).alias(name) for name in _SUMMARY_COLUMNS))
        .collect()
    )


def _score_batch(
    model: LanguageModel,
    docs: pa.RecordBatch,
    vocabulary: MemoryMappedTable,
    look_up: _LookupFn,
) -> pa.RecordBatch:
    tokens = TokenBatch(docs["text"], vocabulary, model.order)
    probs = np.full(len(tokens.places), 1 / (model.distinct_tokens + 1))
    contexts = np.array(model.empty_context)[:, None]
    context_indices = np.zeros(len(probs), np.intp)
    for order, discounts in enumerate(map(np.array, model.discounts), 1):
        total = contexts[TOTAL][context_indices]
        backoff_mass = (discounts[1:] @ contexts[EXTENSIONS])[context_indices]
        keys, key_indices = np.unique(
            hash_rows(tokens.windows(order)), return_inverse=True
        )
        contexts = look_up(order, keys)
        counts = contexts[COUNT][key_indices[tokens.places - order + 1]]
        discounted_counts = counts - discounts[np.minimum(counts, 3)]
        np.divide(
            discounted_counts + backoff_mass * probs, total, out=probs, where=total > 0
        )
        context_indices = key_indices[tokens.places - order]

    base_probs = (tokens.counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
    token_metrics = {
        "n_known": np.sign(tokens.counts),
        "base_score": np.log10(base_probs),
        "score": np.log10(probs),
    }
    doc_offsets = lengths_to_offsets(tokens.lengths)[:-1]
    doc_metrics = {
        name: np.add.reduceat(values, doc_offsets)
        for name, values in token_metrics.items()
    }
    return pa.record_batch(
        {"doc_id": docs["doc_id"], "n_tokens": tokens.lengths} | doc_metrics
    )


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents in hash-partitioned bundles, each sending one lookup per shard for its distinct n-grams."""
    arrow_schema = pa.schema(
        {
            "bundle": pa.int64(),
            "size": pa.int64(),
            "shard": pa.int64(),
            "numbers": pa.binary(),
        }
    )
    spark_schema = "bundle long, size long, shard long, numbers binary"

    def build_requests(bundle: pa.Table) -> pa.Table:
        tokens = TokenBatch(
            bundle["text"].combine_chunks(),
            MemoryMappedTable(model.vocabulary),
            model.order,
        )
        rows = [
            {
                "bundle": bundle["bundle"][0].as_py(),
                "size": order,
                "shard": shard_id,
                "numbers": keys.tobytes(),
            }
            for order, table in enumerate(model.tables, 1)
            for shard_id, keys in table.by_shard(
                sorted_unique(hash_rows(tokens.windows(order)))
            )
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache_key = shard = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if cache_key != (row["size"], row["shard"]):
                cache_key = (row["size"], row["shard"])
                shard = model.tables[row["size"] - 1].open(row["shard"])
            values = shard.look_up(np.frombuffer(row["numbers"], np.uint64))
            yield pa.RecordBatch.from_pylist(
                [row | {"numbers": values.T.tobytes()}], arrow_schema
            )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        def look_up(order: int, keys: np.ndarray) -> np.ndarray:
            payloads = (
                responses.filter(pc.field("size") == order)
                .sort_by("shard")["numbers"]
                .to_pylist()
            )
            return (
                np.frombuffer(b"".join(payloads), np.int64)
                .reshape(len(keys), model.tables[order - 1].width)
                .T
            )

        [batch] = bundle.combine_chunks().to_batches()
        return pa.table(
            _score_batch(model, batch, MemoryMappedTable(model.vocabulary), look_up)
        )

    num_bundles = estimate_num_shards(docs, SLICE_BYTES)

    def group_by_bundle():
        return docs.withColumn(
            "bundle", hash_shard_id(num_bundles, "doc_id", "text")
        ).groupBy("bundle")

    requests = (
        group_by_bundle()
        .applyInArrow(build_requests, spark_schema)
        .repartition("size", "shard")
    )
    responses = requests.sortWithinPartitions("size", "shard").mapInArrow(
        process_requests, spark_schema
    )
    return (
        group_by_bundle()
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_bundle, _SCORES_SCHEMA)
    )
