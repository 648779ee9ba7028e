import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewmill.bounded import create_local_dataframe
from reviewmill.llm.neighbours import build_index, search_index
from reviewmill.llm.proximity_graph import robust_prune
from reviewmill.llm.queries import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def collect_ranked_neighbours(df):
    neighbours = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(neighbours, points, k):
    hits = 0
    for query_id, neighbour_ids in neighbours.items():
        exact_ranking = np.argsort(
            -(points * points[query_id]).sum(axis=1), kind="stable"
        )
        hits += len({*exact_ranking[exact_ranking != query_id][:k]} & {*neighbour_ids})
    return hits / (k * len(neighbours))


def make_edge_case_points(kind):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
        points[7] *= 1e30
    else:
        points[::3] = points[0] + rng.normal(size=(1500, 32)) * (
            1e-4 if kind == "tight cluster" else 0
        )
    return points


@pytest.mark.parametrize("kind", ["uneven lengths", "tight cluster", "copies"])
def test_recall_against_brute_force(spark, kind):
    points = make_edge_case_points(kind)
    embeddings_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    index_df = build_index(embeddings_df, shard_rows=2000)
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "max(size(neighbours)) <= 48"
    ).first() == (len(points), True)
    neighbours = collect_ranked_neighbours(
        search_index(
            index_df, embeddings_df.filter("vec_id % 20 = 0"), 20, block_rows=100
        )
    )
    assert len(neighbours) == 225 and recall(neighbours, points, 20) >= 0.95


def test_pruning_prefers_diverse_directions_and_relaxes_with_alpha():
    points = np.array([[0.0, 0], [1, 0], [2, 0], [0, 3], [10, 0]])
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, 5]])
    assert robust_prune(points, node, candidates, 3, alpha=1.0).tolist() == [[1, 3, 5]]
    assert robust_prune(points, node, candidates, 3, alpha=1.2).tolist() == [[1, 3, 4]]


def test_search_handles_edge_cases_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings, 100),
        (None, [9.0, 9.0]),
        (7, [1.0, 2.0, 3.0]),
    ]
    rows += [
        (4, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (2, [-2.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows),
        "shard block score rank node dimensions query_id",
    )
    neighbours = collect_ranked_neighbours(
        search_index(build_index(embeddings_df, shard_rows=5), embeddings_df, 20)
    )
    assert neighbours == {1: [3, 4, 2], 2: [1, 3, 4], 3: [1, 4, 2], 4: [1, 3, 2]}
    assert (
        search_index(build_index(embeddings_df.limit(0)), embeddings_df, 20).count()
        == 0
    )


def test_recall_and_scores_on_sample_embeddings(spark, sf_dir):
    points = np.array(
        pq.read_table(f"{sf_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result_df = nearest_neighbours(spark, sf_dir)
    assert recall(collect_ranked_neighbours(result_df), points, 20) >= 0.95
    assert all(
        row.score == pytest.approx(points[row.query_id] @ points[row.vec_id], 1e-12)
        for row in result_df.collect()
    )
