"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Rows are hash-partitioned by id, so shards stay balanced however the vectors cluster. Queries run in blocks against
every shard, and the top results from each shard are merged. Edges connect vectors with similar directions. Vectors
with a large norm can score highest even in a different direction, so they are also used as search entry points.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.arrays import (
    to_list_array,
    hash_rows,
    lengths_to_offsets,
    positions_within_runs,
)
from reviewmill.llm.frames import hash_shard_id
from reviewmill.llm.proximity_graph import beam_search, build_graph
from reviewmill.operators.ranking import top_n_per_group
from reviewmill.session import add_package_to_worker_path
from reviewmill.sources.workspace import materialize

_INDEX_SCHEMA = """shard long, dimensions int, node int, vec_ids array<long>, embedding array<double>,
    neighbours array<int>, is_start boolean"""
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
    shard_rows: int = 8192,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``. The result has one row per graph node and can be saved as is.

    Each node keeps up to ``degree`` neighbours out of ``beam`` search candidates, and ``alpha`` relaxes the pruning.
    Larger shards are cheaper to search but slower to build. Identical vectors within a shard share a node.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or non-finite component.
    Duplicate rows count once. Vectors are only compared with others of the same dimension. Other columns are
    ignored, and empty input returns an empty index.
    """
    if min(degree, beam, shard_rows) < 1 or alpha < 1:
        raise ValueError("degree, beam, alpha and shard_rows must be at least 1")
    add_package_to_worker_path(vectors.sparkSession)

    def index_shard(shard: pa.Table) -> pa.Table:
        embeddings = _to_embedding_matrix(shard)
        ids = shard["vec_id"].to_numpy()
        # Deduplicate vectors by hash. This also puts them in a pseudorandom order independent of input row order.
        _, first_indices, row_to_node = np.unique(
            hash_rows(embeddings.view(np.uint64).T),
            return_index=True,
            return_inverse=True,
        )
        nodes, ids = np.unique(np.stack([row_to_node, ids]), axis=1)
        norms = np.hypot.reduce(embeddings[first_indices], axis=1, initial=0)
        edges, entry_points = build_graph(
            embeddings[first_indices] / norms[:, None], degree, beam, alpha
        )
        entry_points = np.append(entry_points, np.argsort(norms, kind="stable")[-beam:])
        is_valid_edge = edges < len(edges)
        columns = {
            "node": np.arange(len(edges), dtype=np.int32),
            "vec_ids": to_list_array(lengths_to_offsets(np.bincount(nodes)), ids),
            "embedding": shard["embedding"].take(first_indices),
            "neighbours": to_list_array(
                lengths_to_offsets(is_valid_edge.sum(axis=1)), edges[is_valid_edge]
            ),
            "is_start": np.isin(np.arange(len(edges)), entry_points),
        }
        return pa.table(
            {name: shard[name].take(first_indices) for name in ("shard", "dimensions")}
            | columns
        )

    sharded_vectors = _filter_valid_vectors(vectors).withColumn(
        "shard", hash_shard_id(vectors.count() // shard_rows + 1, "vec_id")
    )
    return materialize(
        _group_without_coalescing(sharded_vectors, "shard", "dimensions").applyInArrow(
            index_shard, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` inner products for each query: query_id, rank (1-based), vec_id and score.

    Queries have the same columns and validity rules as the indexed rows. Scores are exact, in double precision, and
    ties are broken by the smaller vec_id. A wider ``beam`` improves recall. With ``exclude_self``, the row with the
    query's own id is excluded. Duplicate queries count once.
    """
    add_package_to_worker_path(index.sparkSession)

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _RESULTS_SCHEMA.empty_table()
        return _search_shard(
            nodes.sort_by("node"), query_block, k, max(beam, k + 1), exclude_self
        )

    def explode_range(count: int):
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
        )

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = queries.count() // block_rows + 1
    replicated_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("block", hash_shard_id(num_blocks, "vec_id"))
        .withColumn("shard", explode_range(num_shards))
    )
    keys = "shard", "block", "dimensions"
    cogrouped = _group_without_coalescing(
        index.withColumn("block", explode_range(num_blocks)), *keys
    ).cogroup(_group_without_coalescing(replicated_queries, *keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score")], "vec_id", k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return rows.filter(is_valid).withColumn("dimensions", F.size("embedding"))


def _group_without_coalescing(df: DataFrame, *keys: str):
    """Group by ``keys`` without AQE partition coalescing: groups are small in bytes but take seconds to process."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    embeddings = _to_embedding_matrix(nodes)
    num_nodes = len(nodes)
    neighbours = nodes["neighbours"].combine_chunks()
    ids_by_node = nodes["vec_ids"].combine_chunks()
    degrees = neighbours.value_lengths().to_numpy()
    edges = np.full((num_nodes, max(degrees.max(), 1)), num_nodes, np.int32)
    edges[np.repeat(np.arange(num_nodes), degrees), positions_within_runs(degrees)] = (
        neighbours.flatten().to_numpy()
    )
    entry_points = np.flatnonzero(nodes["is_start"].to_numpy())
    scaled_embeddings = embeddings / np.abs(embeddings).max()
    # Among identical vectors, only the smallest ids can make the top k.
    candidates_per_node = np.append(
        np.minimum(ids_by_node.value_lengths().to_numpy(), k + 1), 0
    )
    id_offsets = ids_by_node.offsets.to_numpy()
    ids = ids_by_node.values.to_numpy()

    results = []
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        queries = _to_embedding_matrix(batch)
        query_ids = batch["vec_id"].to_numpy()
        scaled_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        nearest, _ = beam_search(
            scaled_embeddings,
            np.zeros(num_nodes),
            edges,
            entry_points,
            scaled_queries,
            beam,
        )
        # Sum from left to right so that identical vectors get exactly the same score in every shard and batch.
        scores = np.zeros(nearest.shape)
        for dimension in range(embeddings.shape[1]):
            scores += (
                embeddings[:, dimension].take(nearest, mode="clip")
                * queries[:, dimension, None]
            )
        id_counts = candidates_per_node[nearest.ravel()]
        candidate_ids = ids[
            np.repeat(id_offsets[nearest.ravel()], id_counts)
            + positions_within_runs(id_counts)
        ]
        query_indices = np.repeat(np.arange(nearest.size) // beam, id_counts)
        scores = np.repeat(scores.ravel(), id_counts)
        order = np.lexsort([candidate_ids, -scores, query_indices])
        if exclude_self:
            order = order[candidate_ids[order] != query_ids[query_indices[order]]]
        top_k = order[positions_within_runs(np.bincount(query_indices[order])) < k]
        results.append(
            pa.record_batch(
                [query_ids[query_indices[top_k]], candidate_ids[top_k], scores[top_k]],
                schema=_RESULTS_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)
