"""Lexicon-based toxicity scoring with fuzzy matching and context weighting to distinguish quotes from direct abuse.

A text's raw score is the sum of term weight times context factor over its hits, and its final score is a logistic
function of log1p(raw score). Labelled texts extend the lexicon in any language, set the weights and fit that function.
"""

import json
import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmill.bounded import collect_bounded
from reviewmill.functions.literals import string_array
from reviewmill.llm.abuse import WORD, Lexicon
from reviewmill.llm.arrays import (
    coalesce_batches,
    release_freed_memory,
    iter_text_slices,
)
from reviewmill.llm.frames import (
    select_ids_and_texts,
    evaluate_once,
    configure_workers,
    sanitize_text,
)
from reviewmill.llm.lexicon import (
    MAX_TERM_LENGTH,
    MAX_EDITS,
    LexiconTrie,
    deobfuscate_word,
    deobfuscate_words,
)
from reviewmill.operators.joins import prepare_lookup
from reviewmill.sources.publishing import PublishedOutput
from reviewmill.sources.storage import Storage
from reviewmill.sources.workspace import temporary_table

# Common English insults, used as the default seed terms.
INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass jerk loser moron pathetic scum
    scumbag stupid trash worthless""".split()
)

# Pseudocounts added to a term's observed toxic counts at edit distances 0, 1 and 2.
_SEED_CREDITS = (20, 8, 1)
_LEARNED_CREDITS = (0, 2, 0.5)
_HEAVIEST, _LIGHTEST = 3.0, 0.4
# Minimum precision, and minimum log-likelihood ratio against the base toxic rate, for a learned term.
_LEAST_PRECISION, _LEAST_SURPRISE = 0.75, 8.0
# Default (intercept, slope), and the strength of the L2 penalty that shrinks a fit towards them.
_DEFAULT_CURVE, _CURVE_PENALTY = (-4.0, 4.5), 0.5
# Batch size for matching against a large trie. Each node costs about the same however few words reach it.
_WORDS_PER_TRIE_BATCH = 150_000

_HIT_TYPE = pa.struct(
    {"term": pa.string(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
    | {"weight": pa.float64(), "context": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic coefficients that map the log raw score to a toxicity score."""

    lexicon: Lexicon
    intercept: float = _DEFAULT_CURVE[0]
    slope: float = _DEFAULT_CURVE[1]

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a directory with one JSON file, so its terms can be reviewed and edited."""
        fields = {"intercept": self.intercept, "slope": self.slope}
        fields |= {
            "weights": dict(self.lexicon.weights),
            "ordinary": sorted(self.lexicon.ordinary),
        }
        storage = Storage(spark)
        with PublishedOutput(storage, path).replacing() as staging_path:
            storage.write_text(
                f"{staging_path}/model.json",
                json.dumps(fields, indent=2, ensure_ascii=False),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        fields = json.loads(Storage(spark).read_text(f"{path}/model.json"))
        return cls(
            Lexicon(fields.pop("weights"), frozenset(fields.pop("ordinary"))), **fields
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = INSULTS,
    max_terms: int = 2000,
    max_allowlist_size: int = 200_000,
) -> ToxicityModel:
    """Train a toxicity model on all documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    The model contains the seed terms, at most ``max_terms`` learned terms, and at most ``max_allowlist_size`` benign
    words that fuzzy-match a term. Null ids and labels are skipped, and a document with both labels counts as toxic.
    If there are no labels, only the seed terms are used.
    """
    configure_workers(docs.sparkSession)
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = prepare_lookup(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), labels.count()
    )
    with temporary_table(
        select_ids_and_texts(docs).join(doc_labels, "doc_id")
    ) as examples:
        base_rate = examples.agg(
            (F.count_if("toxic") + 1) / (F.count("*") + 2)
        ).first()[0]
        with temporary_table(_compute_word_statistics(examples)) as word_stats:
            weights, allowlist = _learn_lexicon(
                word_stats,
                base_rate,
                {*map(deobfuscate_word, seed_terms)},
                max_terms,
                max_allowlist_size,
            )
        # Calibrate without the allowlisted words seen only once, to simulate false positives on unseen words.
        calibration_lexicon = Lexicon(
            weights, {word for word, doc_count in allowlist.items() if doc_count > 1}
        )
        log_score = F.round(
            _log_evidence(_find_hits(calibration_lexicon, "text")), 2
        ).alias("level")
        histogram = (
            examples.select(log_score, "toxic")
            .groupBy("level")
            .agg(F.count("*"), F.count_if("toxic"))
        )
        coefs = _fit_logistic_regression(
            sorted(collect_bounded(histogram, "levels of evidence"))
        )
    return ToxicityModel(Lexicon(weights, frozenset(allowlist)), *coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``hits`` (term, start, end, edits, weight, context), ``score`` from 0 to 1, and ``predicted`` (0 or 1).

    Scoring reads only the text column, without truncation or a shuffle. Null and empty texts have no hits and the
    lowest score. A score of exactly 0.5 predicts 1. A word that matches several terms is assigned to the closest.
    Rows are scored independently, so duplicates get the same score and empty input gives empty output. Existing
    columns with those three names are overwritten.
    """
    configure_workers(docs.sparkSession)
    with_hits = docs.withColumn("hits", _find_hits(model.lexicon, text_col))
    scored = with_hits.withColumn("score", _score_hits(model, F.col("hits")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, with the schema unchanged."""
    configure_workers(docs.sparkSession)
    return docs.filter(
        _score_hits(model, _find_hits(model.lexicon, text_col)) < threshold
    )


def _find_hits(lexicon: Lexicon, text_col: str) -> Column:
    @F.arrow_udf(
        "array<struct<term: string, start: long, end: long, edits: int, weight: double, context: double>>"
    )
    def find_abusive_terms(texts: pa.Array) -> pa.Array:
        result = pa.array(
            [
                hits
                for rows in iter_text_slices(texts)
                for hits in lexicon.find(texts[rows])
            ],
            pa.list_(_HIT_TYPE),
        )
        release_freed_memory()
        return result

    return find_abusive_terms(sanitize_text(text_col))


def _log_evidence(hits: Column) -> Column:
    return F.log1p(
        F.aggregate(hits, F.lit(0.0), lambda acc, hit: acc + hit.weight * hit.context)
    )


def _score_hits(model: ToxicityModel, hits: Column) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * _log_evidence(hits)))


def _compute_word_statistics(examples: DataFrame) -> DataFrame:
    """Count each word's ``clean`` documents and its independent occurrences in ``toxic`` documents.

    Occurrences are independent if they differ in previous word, next word and document. This keeps thousands of
    near-duplicates of one toxic text from inflating the counts of its benign words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)

    def add_context(all_words: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            before, after = (
                F.xxhash64(F.get(all_words, i + offset)) for offset in (-1, 1)
            )
            return F.struct(
                word.alias("word"), before.alias("before"), after.alias("after")
            )

        return F.transform(all_words, build_occurrence)

    toxic = examples.filter("toxic").select(
        F.xxhash64("text").alias("document"), words.alias("words")
    )
    toxic = toxic.select(
        "document", F.inline_outer(evaluate_once(F.col("words"), add_context))
    )
    toxic = toxic.groupBy("word", "before").agg(
        F.min("after").alias("after"), F.min("document").alias("document")
    )
    toxic = (
        toxic.groupBy("word", "after")
        .agg(F.min("document").alias("document"))
        .select("word", "document")
        .distinct()
    )
    clean = examples.filter("NOT toxic").select(
        F.explode_outer(F.array_distinct(words)).alias("word"), "toxic"
    )
    combined = clean.union(toxic.select("word", F.lit(True))).filter(
        F.length("word") <= MAX_TERM_LENGTH + MAX_EDITS
    )
    return combined.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )


def _learn_lexicon(
    word_stats: DataFrame,
    base_rate: float,
    seed_terms: set[str],
    max_terms: int,
    max_allowlist_size: int,
) -> tuple[dict[str, tuple[float, ...]], dict[str, int]]:
    """Return the term weights and an allowlist mapping benign fuzzy matches to their clean document counts.

    Words associated with the toxic label become candidates. Each is tested for significance on counts pooled with
    the other candidates within its allowed edit distance.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    eligible = word_stats.filter(
        (toxic >= 2) & (toxic >= _LEAST_PRECISION * (toxic + clean))
    )
    candidates = {
        deobfuscate_word(row.word)
        for row in eligible.orderBy(clean - toxic, "word").take(max_terms)
    }
    allowed_edits = {
        term: _allowed_edits(term)
        for term in candidates | seed_terms
        if len(term) <= MAX_TERM_LENGTH
    }

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = LexiconTrie(allowed_edits)
        for batch in coalesce_batches(batches, _WORDS_PER_TRIE_BATCH):
            if matches := list(trie.match(deobfuscate_words(batch["word"]))):
                rows, terms, edits = map(pa.array, zip(*matches, strict=True))
                yield batch.take(rows).append_column("term", terms).append_column(
                    "edits", edits
                )

    schema = "word string, toxic long, clean long, term string, edits long"
    with temporary_table(
        word_stats.mapInArrow(find_fuzzy_matches, schema)
    ) as fuzzy_matches:
        is_term = F.array_contains(string_array(allowed_edits), F.col("word"))
        allowlist = (
            fuzzy_matches.filter((clean > toxic) & ~is_term)
            .select("word", "clean")
            .distinct()
        )
        allowlist = dict(
            allowlist.orderBy(F.desc("clean"), "word").take(max_allowlist_size)
        )
        # Words seen once are a proxy for unseen words, which are what the fuzzy-match weights will apply to.
        is_rare = ~is_term & (toxic + clean == 1)
        sums = [
            F.sum(F.when(cond, count).otherwise(0))
            for cond in (is_term, is_rare)
            for count in (toxic, clean)
        ]
        edit_stats = fuzzy_matches.groupBy("term", "edits").agg(*sums)
        counts = defaultdict(lambda: np.zeros((MAX_EDITS + 1, 4)))
        for term, edits, *totals in collect_bounded(
            edit_stats, "term statistics", (MAX_EDITS + 1) * len(allowed_edits)
        ):
            counts[term][edits] = totals

    weights = {}
    for term, edits in sorted(allowed_edits.items()):
        term_counts, rare_word_counts = np.hsplit(counts[term][: edits + 1], 2)
        if term in seed_terms or _is_significant(*term_counts.sum(axis=0), base_rate):
            pseudocounts = _SEED_CREDITS if term in seed_terms else _LEARNED_CREDITS
            weights[term] = _compute_edit_weights(
                [term_counts[0], *rare_word_counts[1:]], pseudocounts
            )
    return {
        term: edit_weights for term, edit_weights in weights.items() if edit_weights
    }, allowlist


def _allowed_edits(term: str) -> int:
    return 0 if len(term) < 4 else 1 if len(term) < 7 else 2


def _is_significant(toxic: float, clean: float, base_rate: float) -> bool:
    if not toxic or toxic < _LEAST_PRECISION * (toxic + clean):
        return False
    classes = (toxic, base_rate), (clean, 1 - base_rate)
    return (
        sum(
            count * math.log(count / (toxic + clean) / prior)
            for count, prior in classes
            if count
        )
        >= _LEAST_SURPRISE
    )


def _compute_edit_weights(
    counts_by_distance: Sequence[np.ndarray], pseudocounts: Sequence[float]
) -> tuple[float, ...]:
    """Return -log P(hit is benign) for each edit distance, capped so that weights never increase with distance."""
    weights = [_HEAVIEST]
    for (toxic, clean), pseudocount in zip(
        counts_by_distance, pseudocounts, strict=False
    ):
        weight = math.log1p((toxic + pseudocount) / (clean + 1))
        if weight < _LIGHTEST:
            break
        weights.append(min(weight, weights[-1]))
    return tuple(weights[1:])


def _fit_logistic_regression(
    histogram: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit a penalized logistic regression to (log raw score, text count, toxic count) bins by damped Newton steps."""
    log_scores, text_counts, toxic_counts = np.array(histogram, float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(log_scores), log_scores])
    coefs = np.array(_DEFAULT_CURVE)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (text_counts * probs - toxic_counts) + _CURVE_PENALTY * (
            coefs - _DEFAULT_CURVE
        )
        hessian = design.T * (
            text_counts * probs * (1 - probs)
        ) @ design + _CURVE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)
