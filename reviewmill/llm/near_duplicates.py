"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a circulant MinHash signature per document in one pass and split it into LSH bands. Deduplicate documents
   with identical shingle sets.
2. Bucket documents by band. A bucket's smallest id is its hub. Each document is verified against the hubs it shares
   the most buckets with, so a group of any size needs only a few comparisons per member.
3. Skip buckets whose members are already connected. Resolve the rest exactly: prefix and positional filtering prune
   the pairs that cannot reach the threshold, and every remaining pair is verified.

The result is the same as verifying every pair in every bucket, without capping or collecting any bucket.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reviewmill.llm.arrays import (
    to_list_array,
    hash_rows,
    lengths_to_offsets,
    release_freed_memory,
    runs,
    iter_text_slices,
)
from reviewmill.llm.components import connected_components
from reviewmill.llm.frames import (
    checkpoint,
    hash_shard_id,
    select_ids_and_texts,
    configure_workers,
    sanitize_text,
)
from reviewmill.llm.shingles import circulant_minhash, hash_shingle_sets, numbered_sets
from reviewmill.operators.joins import prepare_lookup
from reviewmill.operators.ranking import top_n_per_group
from reviewmill.sources.workspace import materialize, temporary_table

_HUBS_PER_DOCUMENT = 2
_PAIR_COLUMNS = ("doc_id", "n_shingles", "hub", "hub_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default one in
    four million at the threshold, and one in a billion at 0.8. A verification task holds about ``tile_shingles``
    shingles for each side of its pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 4
    tile_shingles: int = 300_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_shingles)
            < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes positive")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id in its group), kept (whether the
    document has that id) and n_rows.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Null texts and texts without words match nothing. Rows that share an id are treated as one
    document, using the text with the largest hash, and are counted in ``n_rows``. Rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    configure_workers(docs.sparkSession)
    rows = (
        select_ids_and_texts(docs)
        .dropna(subset="doc_id")
        .withColumn("version", F.xxhash64("text"))
    )
    with ExitStack() as stack:

        def write_temp_table(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        signatures = write_temp_table(_compute_signatures(rows, similarity))
        exact_duplicates = checkpoint(_find_exact_duplicates(signatures))
        distinct = signatures.join(
            prepare_lookup(exact_duplicates.select(F.col("node").alias("doc_id"))),
            "doc_id",
            "left_anti",
        )
        buckets = write_temp_table(_find_shared_buckets(distinct))
        candidate_ids = prepare_lookup(
            buckets.select("doc_id").distinct(), signatures.count()
        )
        candidates = checkpoint(
            signatures.join(candidate_ids, "doc_id").select(
                "doc_id", "version", "n_shingles"
            )
        )
        texts = rows.join(prepare_lookup(candidates), ["doc_id", "version"]).drop(
            "version"
        )
        texts = write_temp_table(texts.dropDuplicates(["doc_id"]))

        edges = _verify(
            _select_top_candidate_pairs(buckets, candidates), texts, similarity
        )
        components = connected_components(exact_duplicates.union(edges))
        prefixes = write_temp_table(
            _build_prefix_index(
                _find_unresolved_documents(buckets, components, texts), similarity
            )
        )
        for generate_pairs in (
            _pair_with_central_document,
            _pair_outside_largest_component,
        ):
            prefixes = _filter_cross_component_prefixes(prefixes, components)
            if prefixes.isEmpty():
                break
            edges = _verify(generate_pairs(prefixes), texts, similarity)
            components = connected_components(components.union(edges))

        columns = (
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id = component AS kept",
            "n_rows",
        )
        return materialize(_with_component(signatures, components).selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated to one row. Rows with a null id are all kept, as are documents without words.
    """
    groups = group_near_duplicates(docs, similarity)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(sanitize_text()), F.struct("*")
    )
    rows = rows.toDF("id", "version", "row")

    def select_ids(condition: str) -> DataFrame:
        return groups.filter(condition).select(F.col("doc_id").alias("id"))

    deduplicated = rows.join(
        prepare_lookup(select_ids("NOT kept OR n_rows > 1")), "id", "left_anti"
    ).select("row")
    if not (duplicate_ids := select_ids("kept AND n_rows > 1")).isEmpty():
        canonical_row = F.max_by("row", F.struct("version", F.to_json("row"))).alias(
            "row"
        )
        deduplicated = deduplicated.union(
            rows.join(prepare_lookup(duplicate_ids), "id")
            .groupBy("id")
            .agg(canonical_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size and digest of each document's shingle set, and its LSH bucket in each band."""
    bands = similarity.bands
    band_rows = similarity.band_rows

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            shingle_sets = hash_shingle_sets(chunk["text"], similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            signatures = [
                circulant_minhash(shingles, bands * band_rows)
                for shingles in shingle_sets
                if len(shingles)
            ]
            band_values = np.array(signatures, np.uint32).reshape(-1, band_rows).T
            buckets = hash_rows(
                [*band_values, np.tile(np.arange(bands), len(signatures))]
            ).view(np.int64)
            digests = pa.array(
                [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
            )
            columns = {"n_shingles": sizes, "digest": digests}
            columns["buckets"] = to_list_array(
                lengths_to_offsets(np.sign(sizes) * bands), buckets
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "version": chunk["version"]} | columns
            )
        release_freed_memory()

    schema = (
        "doc_id long, version long, n_shingles long, digest binary, buckets array<long>"
    )
    canonical_signature = F.max_by(
        F.struct("version", "n_shingles", "digest", "buckets"), "version"
    ).alias("chosen")
    doc_signatures = (
        rows.mapInArrow(compute_batch_signatures, schema)
        .groupBy("doc_id")
        .agg(canonical_signature, F.count("*").alias("n_rows"))
    )
    return doc_signatures.select("doc_id", "chosen.*", "n_rows")


def _with_group_min_id(df: DataFrame, key: str, name: str) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, and add the group's smallest doc_id as column ``name``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias(name), F.count("*").alias("members")
    )
    return df.join(groups.filter("members > 1").drop("members").hint("rebalance"), key)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    duplicates = _with_group_min_id(
        signatures.filter("n_shingles > 0").select("doc_id", "digest"), "digest", "root"
    )
    return duplicates.filter("doc_id != root").select(
        F.col("doc_id").alias("node"), "root"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    return _with_group_min_id(
        signatures.select("doc_id", F.explode("buckets").alias("bucket")),
        "bucket",
        "hub",
    )


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined = docs.join(
        prepare_lookup(components.toDF("doc_id", "root")), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _select_top_candidate_pairs(buckets: DataFrame, candidates: DataFrame) -> DataFrame:
    shared_bucket_counts = (
        buckets.filter("doc_id != hub").groupBy("doc_id", "hub").count()
    )
    pairs = top_n_per_group(
        shared_bucket_counts,
        ["doc_id"],
        [F.desc("count")],
        "hub",
        _HUBS_PER_DOCUMENT,
        "place",
    )
    sizes = prepare_lookup(candidates.select("doc_id", "n_shingles"))
    return pairs.join(sizes, "doc_id").join(sizes.toDF("hub", "hub_shingles"), "hub")


def _find_unresolved_documents(
    buckets: DataFrame, components: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the text and component of each document that shares a bucket with another component."""
    members = _with_component(buckets, components)
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_docs = (
        members.join(unresolved_buckets.hint("rebalance"), "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )
    return texts.join(prepare_lookup(checkpoint(unresolved_docs)), "doc_id")


def _build_prefix_index(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the first one a document shares with a match in another component.

    Shingles confined to one component sort first, then the rest by ascending document frequency. A pair can only
    overlap from its first common shingle onward, which gives an upper bound on the other document's size: ``reach``.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles
            for row_slice in iter_text_slices(texts)
            for shingles in hash_shingle_sets(
                texts[row_slice], similarity.shingle_words
            )
        ]
        return to_list_array(
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    doc_shingles = docs.select(
        "doc_id",
        "n_shingles",
        "component",
        F.explode_outer(hash_shingles("text")).alias("shingle"),
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    shared_shingles = doc_shingles.drop("component").join(
        shingle_stats.filter("mixed").drop("mixed").hint("rebalance"), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    percent = similarity.percent
    return (
        shared_shingles.withColumn(
            "onward", F.row_number().over(frequency_window).cast("long")
        )
        .filter(f"100 * onward >= {percent} * n_shingles")
        .selectExpr(
            "shingle",
            "doc_id",
            "n_shingles",
            f"{100 + percent} * onward DIV {percent} - n_shingles AS reach",
        )
    )


def _filter_cross_component_prefixes(
    prefixes: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep the prefix index entries that could still connect two components."""
    entries = _with_component(prefixes, components)
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("longest_reach"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    cross_component_entries = entries.join(
        shingle_stats.filter("mixed").hint("rebalance"), "shingle"
    )
    return checkpoint(
        cross_component_entries.filter(
            "reach >= smallest AND n_shingles <= longest_reach"
        ).select(entries.columns)
    )


def _pair_with_central_document(entries: DataFrame) -> DataFrame:
    """For each shingle, pair the document with the least unique text with the rest, as it is most likely to match."""
    entry = F.struct(
        (F.col("n_shingles") - F.col("reach")).alias("own"),
        "doc_id",
        "n_shingles",
        "reach",
        "component",
    )
    central_docs = entries.groupBy("shingle").agg(F.min(entry).alias("entry"))
    return _find_feasible_pairs(entries, central_docs.select("shingle", "entry.*"))


def _pair_outside_largest_component(entries: DataFrame) -> DataFrame:
    """For each shingle, pair documents outside its largest component with the rest, covering all unresolved pairs."""
    component_counts = entries.groupBy("shingle", "component").count()
    largest_components = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).component.alias("largest")
    )
    return _find_feasible_pairs(
        entries,
        entries.join(largest_components.hint("rebalance"), "shingle").filter(
            "component != largest"
        ),
    )


def _find_feasible_pairs(entries: DataFrame, hubs: DataFrame) -> DataFrame:
    hubs = hubs.select("shingle", "doc_id", "n_shingles", "reach", "component")
    hubs = hubs.toDF(
        "shingle", "hub", "hub_shingles", "hub_reach", "hub_component"
    ).hint("rebalance")
    is_feasible = "component != hub_component AND n_shingles <= hub_reach AND hub_shingles <= reach"
    return (
        entries.join(hubs, "shingle")
        .filter(is_feasible)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``hub``) pairs whose exact Jaccard similarity meets the threshold.

    Full shingle sets are compared word for word. Hubs are hash-partitioned into stripes, and each stripe is split
    into tiles according to the size of its paired documents, so a hub can have any number of pairs. Each text is
    shuffled once per tile that needs it rather than once per pair.
    """

    def verify_tile(tile: pa.Table, tile_texts: pa.Table) -> pa.Table:
        tile = tile.select(["doc_id", "hub"]).sort_by("hub")
        shingle_sets = numbered_sets(
            tile_texts["text"].combine_chunks(), similarity.shingle_words
        )
        sets_by_id = dict(
            zip(tile_texts["doc_id"].to_numpy().tolist(), shingle_sets, strict=True)
        )
        in_hub = np.zeros(sum(map(len, shingle_sets)), bool)
        doc_ids = tile["doc_id"].to_numpy().tolist()
        is_match = []
        for hub, row_slice in runs(tile["hub"].to_numpy()):
            in_hub[sets_by_id[hub]] = True
            for doc_id in doc_ids[row_slice]:
                overlap = np.count_nonzero(in_hub[sets_by_id[doc_id]])
                is_match.append(
                    100 * overlap
                    >= similarity.percent
                    * (len(sets_by_id[hub]) + len(sets_by_id[doc_id]) - overlap)
                )
            in_hub[sets_by_id[hub]] = False
        return tile.filter(np.array(is_match, bool))

    pairs = checkpoint(pairs.select(*_PAIR_COLUMNS))
    total_hub_shingles = (
        pairs.select("hub", "hub_shingles")
        .distinct()
        .agg(F.sum("hub_shingles"))
        .first()[0]
    )
    if not total_hub_shingles:
        return pairs.select("doc_id", "hub")
    num_stripes = total_hub_shingles // similarity.tile_shingles + 1
    striped_pairs = pairs.withColumn("stripe", hash_shard_id(num_stripes, "hub"))
    tile_counts = striped_pairs.groupBy("stripe").agg(
        F.expr(f"sum(n_shingles) DIV {similarity.tile_shingles} + 1 AS tiles")
    )
    striped_pairs = striped_pairs.join(
        prepare_lookup(tile_counts, num_stripes), "stripe"
    )

    def assign_tiles() -> DataFrame:
        tile_id = F.pmod(F.xxhash64("doc_id"), "tiles") * num_stripes + F.col("stripe")
        return striped_pairs.select("doc_id", "hub", tile_id.alias("tile"))

    tile_doc_ids = (
        assign_tiles()
        .select("tile", F.explode(F.array("doc_id", "hub")).alias("doc_id"))
        .distinct()
    )
    tile_texts = texts.select("doc_id", "text").join(
        prepare_lookup(tile_doc_ids, 2 * pairs.count()), "doc_id"
    )
    return (
        assign_tiles()
        .groupBy("tile")
        .cogroup(tile_texts.groupBy("tile"))
        .applyInArrow(verify_tile, "doc_id long, hub long")
    )
