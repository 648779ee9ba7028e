"""Batched construction and search of a single shard's proximity graph, using robust pruning.

A graph is a matrix with one adjacency list per row. Unused slots are padded with ``len(points)``.
"""

import numpy as np

from reviewmill.llm.arrays import positions_within_runs, run_starts

_BATCH_SIZE = 128
_NUM_ENTRY_POINTS = 32
# Early search steps visit distant points, which are the candidates for long-range edges.
_MAX_TRACKED_STEPS = 16
_SENTINEL_COST = 1e300


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct, randomly ordered points and return its edges and entry points.

    Each point is inserted by searching the graph built so far, pruning the candidates to ``degree`` neighbours and
    adding reverse edges. An adjacency list may grow to 1.5 times ``degree`` before it is pruned again. Unreachable
    points become additional entry points, so every point can be found.
    """
    num_points = len(points)
    edges = np.full((num_points, degree + (degree + 1) // 2), num_points, np.int32)
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    num_inserted = 1
    while num_inserted < num_points:
        batch = np.arange(
            num_inserted,
            min(num_points, num_inserted + min(_BATCH_SIZE, num_inserted // 4 + 1)),
        )
        nearest, search_path = beam_search(
            points,
            half_sq_norms,
            edges,
            np.arange(min(num_inserted, _NUM_ENTRY_POINTS)),
            points[batch],
            beam_width,
        )
        edges[batch, :degree] = robust_prune(
            points, batch, np.hstack([nearest, search_path]), degree, alpha
        )
        _add_reverse_edges(points, edges, batch, degree, alpha)
        num_inserted += len(batch)
    return edges, _find_entry_points(edges)


def beam_search(
    points: np.ndarray,
    bias: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the ``beam_width`` lowest-cost points found and the first points expanded.

    The cost is ``bias - point . query``. Each beam entry packs the point index and a "not yet expanded" flag into
    the low bits of its cost, so a single sort per step keeps all three aligned.
    """
    num_points = len(points)
    payload_mask = (2 << len(points).bit_length()) - 1

    def pack_entries(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            costs.view(np.int64) & ~payload_mask | nodes << 1 | (nodes < num_points)
        ).view(np.float64)

    sentinel = pack_entries(np.full(1, _SENTINEL_COST), np.full(1, num_points))[0]
    initial_entries = pack_entries(
        bias[entry_points] - queries @ points[entry_points].T, entry_points
    )
    beams = np.sort(
        np.hstack([initial_entries, np.full((len(queries), beam_width), sentinel)])
    )[:, :beam_width].copy()
    beam_bits = beams.view(np.int64)
    seen = np.zeros((len(queries), num_points + 1), bool)
    seen[:, entry_points] = seen[:, num_points] = True
    search_path = np.full((len(queries), _MAX_TRACKED_STEPS), num_points)
    for step in range(num_points):
        unexpanded = (beam_bits & 1).astype(bool)
        active = np.flatnonzero(unexpanded.any(axis=1))
        if not len(active):
            break
        slots = unexpanded[active].argmax(axis=1)
        beam_bits[active, slots] ^= 1
        nodes = (beam_bits[active, slots] & payload_mask) >> 1
        if step < _MAX_TRACKED_STEPS:
            search_path[active, step] = nodes
        neighbours = edges[nodes]
        unseen = np.sort(
            np.where(seen[active[:, None], neighbours], num_points, neighbours)
        )
        unseen = unseen[:, : (unseen < num_points).any(axis=0).sum()]
        seen[active[:, None], unseen] = True
        dot_products = (
            points.take(unseen, axis=0, mode="clip") @ queries[active, :, None]
        )
        costs = np.where(
            unseen < num_points,
            bias.take(unseen, mode="clip") - dot_products[:, :, 0],
            _SENTINEL_COST,
        )
        beams[active] = np.sort(
            np.hstack([beams[active], pack_entries(costs, unseen)])
        )[:, :beam_width]
    return (beam_bits & payload_mask) >> 1, search_path


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates that are closer to a selected neighbour.

    Remaining slots use a relaxed rule, which skips a candidate only if it is more than ``alpha`` times closer to a
    selected neighbour than to the node.
    """
    num_points = len(points)
    rows = np.arange(len(nodes))
    offsets = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = np.einsum("ijj->ij", gram)
    sq_dists_to_selected = np.where(
        (candidates == num_points) | (candidates == nodes[:, None]), -1.0, np.inf
    )
    selected = np.full((len(nodes), degree), num_points, np.int32)
    for slot in range(degree):
        strict = sq_dists_to_selected >= sq_dists
        relaxed = sq_dists_to_selected * alpha**2 >= sq_dists
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        if not eligible.any():
            break
        nearest = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], num_points
        )
        sq_dists_to_selected = np.minimum(
            sq_dists_to_selected,
            sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest],
        )
        sq_dists_to_selected[candidates == selected[:, slot, None]] = -1.0
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    num_points, capacity = edges.shape
    rows, slots = np.nonzero(edges[new_nodes] < num_points)
    order = np.argsort(edges[new_nodes[rows], slots], kind="stable")
    sources = edges[new_nodes[rows], slots][order]
    targets = new_nodes[rows][order]
    while len(sources):
        slot_offsets = positions_within_runs(
            np.diff(run_starts(sources), append=len(sources))
        )
        slots = (edges[sources] < num_points).sum(axis=1) + slot_offsets
        fits = slots < capacity
        edges[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        overflow_nodes = sources[run_starts(sources)]
        for start in range(0, len(overflow_nodes), _BATCH_SIZE):
            batch = overflow_nodes[start : start + _BATCH_SIZE]
            edges[batch, :degree] = robust_prune(
                points, batch, edges[batch], degree, alpha
            )
            edges[batch, degree:] = num_points


def _find_entry_points(edges: np.ndarray) -> np.ndarray:
    entry_points = frontier = np.arange(min(len(edges), _NUM_ENTRY_POINTS))
    visited = np.zeros(len(edges) + 1, bool)
    visited[-1] = True
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~visited[neighbours]]
    return np.append(entry_points, np.flatnonzero(~visited))
