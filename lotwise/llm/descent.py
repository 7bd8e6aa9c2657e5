"""Approximate k-nearest-neighbour graph construction with NN-descent.

NN-descent (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures",
2011) assumes that a neighbour of a neighbour is likely to be a neighbour. Each pass runs a local join among every
node's neighbours and keeps the links that are shorter than a node's current ones. Random initialization needs more
passes as the table grows, so large tables are initialized from overlapping groups of nodes near a common pivot.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import counts_to_offsets, mix64
from lotwise.llm.node_blocks import (
    BATCH_BYTES,
    NEW_LINK_FLAG,
    NO_LINK,
    NO_NODE,
    VALUES_PER_CHUNK,
    TASK_VALUES,
    BlockLayout,
    Rows,
    encode_new_links,
    filter_non_null,
    concat_binary_column,
    merge_shortest_links,
    map_partition_rows,
    decode_link_nodes,
    shuffle_and_map,
    upcast_for_squaring,
    group_indices_by_key,
    decode_squared_distances,
)
from lotwise.sources.scratch import IterationCheckpointer, materialize

# Long-range links, to a node's nearest neighbours within a random group. They let a search move between clusters.
_LONG_LINKS = 4
_RANDOM_GROUP = 256
# Group size for random initialization, which is used as long as two such groups cover a quarter of the table.
_FIRST_GROUP = 1024
_SMALL_TABLE = 8 * _FIRST_GROUP
# Pivot group size per unit of degree, and the maximum number of vector components across all pivots.
_GROUP_PER_DEGREE = 64
_PIVOT_VALUES = 1 << 20
# A pass over a large graph runs in this many waves, so that shuffle files hold only one wave's vectors at a time.
_WAVES = 4
_OFFERS = "to long, places binary, links binary"

_log = logging.getLogger(__name__)


def build_knn_graph(
    blocks: DataFrame,
    layout: BlockLayout,
    degree: int,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Add ``targets`` to each block of ``vectors``: a fixed-width adjacency list per node, padded with NO_NODE."""
    graph_checkpointer = IterationCheckpointer()
    neighbourhood_checkpointer = IterationCheckpointer()
    if layout.node_count <= _SMALL_TABLE:
        graph = materialize(_link_at_random(blocks, layout, 2, _FIRST_GROUP, degree))
        long_links = _sample_links(graph, degree)
    else:
        graph = graph_checkpointer.advance(_link_around_pivots(blocks, layout, degree))
        long_links = _link_at_random(blocks, layout, 1, _RANDOM_GROUP, _LONG_LINKS)
    tasks_per_block = math.ceil(
        layout.node_count
        / layout.blocks
        / max(1, TASK_VALUES // (2 * degree * layout.dimensions))
    )
    tasks_per_wave = layout.blocks * math.ceil(tasks_per_block / _WAVES)
    for iteration in range(max_passes):
        neighbourhoods = neighbourhood_checkpointer.advance(
            _build_neighbourhoods(graph, layout, degree, tasks_per_block, iteration)
        )
        for first_task in range(0, layout.blocks * tasks_per_block, tasks_per_wave):
            wave = neighbourhoods.where(
                F.col("to").between(first_task, first_task + tasks_per_wave - 1)
            )
            candidates = _run_local_joins(
                wave, tasks_per_wave, blocks, graph, layout, degree
            )
            graph = graph_checkpointer.advance(
                _select_shortest_links(
                    [graph, candidates], layout, degree, age=first_task == 0
                )
            )
        new_link_ratio = (
            graph.agg(F.try_divide(F.sum("fresh"), F.sum("held"))).first()[0] or 0
        )
        _log.info("pass %d left %.3f of the links new", iteration + 1, new_link_ratio)
        if new_link_ratio < tolerance:
            break
    return _with_search_targets(blocks, graph, long_links, layout, degree)


def _link_around_pivots(
    blocks: DataFrame, layout: BlockLayout, degree: int
) -> DataFrame:
    """Link each node to its nearest neighbours in the groups of its nearest pivots. Oversized groups are split."""
    pivots_per_node, group_size = max(1, degree // 2), _GROUP_PER_DEGREE * degree
    num_pivots = min(
        math.ceil(layout.node_count * pivots_per_node / group_size),
        max(1, _PIVOT_VALUES // layout.dimensions),
    )
    pivots = upcast_for_squaring(_sample_vectors(blocks, layout, num_pivots))
    pivots_per_node = min(pivots_per_node, len(pivots))

    def assign_pivots(rows: Rows) -> Rows:
        for row in rows:
            nearest = _find_nearest(
                upcast_for_squaring(layout.vectors(row["vectors"])),
                pivots,
                pivots_per_node,
            )[0]
            yield row | {
                "groups": nearest,
                "counts": np.bincount(nearest.ravel(), minlength=len(pivots)).tolist(),
            }

    tables = [blocks.select("to", "vectors")]
    assigned = shuffle_and_map(
        tables,
        layout.blocks,
        assign_pivots,
        "to long, vectors binary, groups binary, counts array<long>",
    )
    assigned = materialize(assigned)
    totals = assigned.select(F.posexplode("counts")).groupBy("pos").sum("col").collect()
    sizes = np.array([total for _, total in sorted(totals)])
    return _link_within_groups(
        assigned.drop("counts"),
        sizes,
        2 * group_size,
        layout,
        math.ceil(degree / 4),
        degree,
    )


def _link_at_random(
    blocks: DataFrame, layout: BlockLayout, groups_per_node: int, size: int, keep: int
) -> DataFrame:
    """Link each node to its ``keep`` nearest neighbours in ``groups_per_node`` random groups of about ``size`` nodes."""
    nodes = F.sequence("to", F.lit(layout.node_count - 1), F.lit(layout.blocks))
    salts = F.transform(
        nodes,
        lambda node: F.array(
            *(F.xxhash64(node, F.lit(seed)) for seed in range(groups_per_node))
        ),
    )
    salted_blocks = blocks.withColumn("lots", F.flatten(salts))
    return _link_within_groups(
        salted_blocks,
        np.full(groups_per_node, layout.node_count),
        size,
        layout,
        keep,
        keep,
    )


def _sample_links(graph: DataFrame, degree: int) -> DataFrame:
    """Sample a few of each node's links. Links built from random groups can serve as long-range links."""

    def sample_partition(rows: Rows) -> Rows:
        for row in rows:
            lists = np.frombuffer(row["lists"], np.uint64).reshape(-1, degree)
            yield {
                "to": row["to"],
                "lists": np.take_along_axis(
                    lists, np.argsort(mix64(lists))[:, :_LONG_LINKS], 1
                ),
            }

    return map_partition_rows(graph, sample_partition, "to long, lists binary")


def _sample_vectors(blocks: DataFrame, layout: BlockLayout, count: int) -> np.ndarray:
    """Collect the vectors of ``count`` random nodes, using a fixed seed for reproducibility."""
    sampled_nodes = (
        np.random.default_rng(0)
        .choice(layout.node_count, count, replace=False)
        .astype(np.uint32)
    )

    def select_sampled(rows: Rows) -> Rows:
        for row in rows:
            block_nodes = sampled_nodes[sampled_nodes % layout.blocks == row["to"]]
            yield {
                "nodes": block_nodes,
                "vectors": layout.vectors(row["vectors"])[block_nodes // layout.blocks],
            }

    samples = (
        map_partition_rows(blocks, select_sampled, "nodes binary, vectors binary")
        .toArrow()
        .to_pylist()
    )
    return layout.vectors(concat_binary_column(samples, "vectors", np.uint8))[
        np.argsort(concat_binary_column(samples, "nodes", np.uint32))
    ]


def _link_within_groups(
    blocks: DataFrame,
    sizes: np.ndarray,
    max_group_size: int,
    layout: BlockLayout,
    keep: int,
    width: int,
) -> DataFrame:
    """Find each node's ``keep`` shortest links in each of its ``groups``, then retain the ``width`` shortest overall.

    ``sizes`` holds the size of each group. Groups larger than ``max_group_size`` are salted into subgroups of about
    that size. If the blocks have precomputed salts (``lots``) instead of ``groups``, every node is in every group.
    """
    subgroup_counts = -(-sizes // max_group_size)
    subgroup_offsets = counts_to_offsets(subgroup_counts)
    total_values = int(sizes.sum()) * max(layout.dimensions, 4 * keep)
    num_tasks = layout.blocks * math.ceil(total_values / TASK_VALUES / layout.blocks)

    def route_to_tasks(rows: Rows) -> Rows:
        for row in rows:
            nodes = layout.nodes(row["to"])
            vectors = layout.vectors(row["vectors"])
            if "lots" in row:
                groups = np.arange(len(sizes))
                salts = np.reshape(row["lots"], (len(nodes), -1))
            else:
                groups = np.frombuffer(row["groups"], np.uint32).reshape(len(nodes), -1)
                salts = mix64(mix64(nodes)[:, None] + groups).view(np.int64)
            node_indices = np.repeat(np.arange(len(nodes)), salts.shape[1])
            groups = (
                subgroup_offsets[groups] + salts % subgroup_counts[groups]
            ).ravel()
            for task, indices in group_indices_by_key(groups % num_tasks):
                selected = node_indices[indices]
                yield {
                    "to": task,
                    "groups": groups[indices] // num_tasks,
                    "nodes": nodes[selected],
                    "vectors": vectors[selected],
                }

    def link_group_members(rows: Rows) -> Rows:
        rows = sorted(rows, key=lambda row: row["nodes"])
        nodes = concat_binary_column(rows, "nodes", np.uint32)
        groups = concat_binary_column(rows, "groups", np.int64)
        vectors = layout.vectors(concat_binary_column(rows, "vectors", np.uint8))
        links = np.full((len(nodes), keep), NO_LINK)
        rows.clear()
        for _, indices in group_indices_by_key(groups):
            members = upcast_for_squaring(vectors[indices])
            neighbours, sq_distances = _find_nearest(
                members, members, min(keep, len(indices) - 1), itself=False
            )
            links[indices, : neighbours.shape[1]] = encode_new_links(
                sq_distances, nodes[indices][neighbours]
            )
        return layout.offers(nodes, links)

    routed = map_partition_rows(
        blocks, route_to_tasks, "to long, groups binary, nodes binary, vectors binary"
    )
    return _select_shortest_links(
        [shuffle_and_map([routed], num_tasks, link_group_members, _OFFERS)],
        layout,
        width,
    )


def _find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, count: int, itself: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of the ``count`` nearest candidates for each vector."""
    centre = np.median(candidates[:: len(candidates) // 32 + 1], axis=0)
    vectors = vectors - centre
    candidates = candidates - centre
    left = np.hstack([vectors, np.ones_like(vectors[:, :1])])
    right = np.vstack(
        [-2 * candidates.T, np.einsum("nd,nd->n", candidates, candidates)]
    )
    nearest = np.empty((len(left), count), np.uint32)
    sq_distances = np.empty((len(left), count))
    chunk_size = max(32, VALUES_PER_CHUNK // len(candidates))
    for start in range(0, len(left), chunk_size):
        scores = left[start : start + chunk_size] @ right
        row_indices = np.arange(len(scores))
        if not itself:
            scores[row_indices, start + row_indices] = np.inf
        for rank in range(count):
            nearest[start : start + chunk_size, rank] = best = scores.argmin(axis=1)
            (
                sq_distances[start : start + chunk_size, rank],
                scores[row_indices, best],
            ) = (scores[row_indices, best], np.inf)
    return nearest, sq_distances + np.einsum("nd,nd->n", vectors, vectors)[:, None]


def _select_shortest_links(
    tables: list[DataFrame], layout: BlockLayout, width: int, age: bool = False
) -> DataFrame:
    """Keep each node's shortest distinct links, existing or candidate. With ``age``, existing links are marked old."""

    def merge_block(rows: Rows) -> Rows:
        block, lists, other_rows = _merge_block_candidates(rows, layout, width)
        for row in filter_non_null(other_rows, "lists"):
            existing = np.frombuffer(row["lists"], np.uint64)
            _add(lists, existing & ~NEW_LINK_FLAG if age else existing)
        yield {
            "to": block,
            "lists": lists,
            "fresh": int((lists & NEW_LINK_FLAG).sum()),
            "held": int((lists != NO_LINK).sum()),
        }

    return shuffle_and_map(
        tables,
        layout.blocks,
        merge_block,
        "to long, lists binary, fresh long, held long",
    )


def _merge_block_candidates(
    rows: Rows, layout: BlockLayout, width: int
) -> tuple[int, np.ndarray, list[dict]]:
    """Return the block id, each node's shortest candidate links and the other rows. Merges in batches to bound memory."""
    lists = None
    pending = []
    pending_bytes = 0
    other_rows = []
    for row in rows:
        if lists is None:
            block = row["to"]
            lists = np.full((len(layout.nodes(row["to"])), width), NO_LINK)
        (pending if row["links"] else other_rows).append(row)
        pending_bytes += len(row["links"] or b"")
        if pending_bytes >= 2 * BATCH_BYTES:
            merge_shortest_links(lists, pending)
            pending, pending_bytes = [], 0
    merge_shortest_links(lists, pending)
    return block, lists, other_rows


def _add(lists: np.ndarray, links: np.ndarray) -> None:
    merge_shortest_links(
        lists, [{"places": np.arange(len(lists), dtype=np.uint16), "links": links}]
    )


def _reverse_links(
    graph: DataFrame, layout: BlockLayout, seed: int | None = None
) -> DataFrame:
    """Emit each link, reversed, as a candidate for its target node. With ``seed``, distances are randomized for sampling."""

    def reverse_partition(rows: Rows) -> Rows:
        for row in rows:
            nodes = layout.nodes(row["to"])
            links = np.frombuffer(row["lists"], np.uint64)
            nodes = np.repeat(nodes, len(links) // len(nodes))[links != NO_LINK]
            links = links[links != NO_LINK]
            targets = decode_link_nodes(links)
            sq_distances = (
                decode_squared_distances(links)
                if seed is None
                else mix64(mix64(nodes) + targets + (seed << 32))
            )
            yield from layout.offers(
                targets,
                encode_new_links(sq_distances, nodes) & (links | ~NEW_LINK_FLAG),
            )

    return map_partition_rows(graph, reverse_partition, _OFFERS)


def _build_neighbourhoods(
    graph: DataFrame,
    layout: BlockLayout,
    degree: int,
    tasks_per_block: int,
    iteration: int,
) -> DataFrame:
    """Combine each node's neighbours with a new random sample of up to ``degree`` of its reverse neighbours.

    Sampling bounds the neighbourhood size even for hub nodes. Each entry in ``seats`` is the low 32 bits of a link.
    """

    def build_for_block(rows: Rows) -> Rows:
        block, reverse_sample, graph_rows = _merge_block_candidates(
            rows, layout, degree
        )
        neighbours = np.full((len(reverse_sample), 2 * degree), NO_LINK)
        _add(
            neighbours,
            np.hstack(
                [
                    reverse_sample,
                    concat_binary_column(graph_rows, "lists", np.uint64).reshape(
                        reverse_sample.shape
                    ),
                ]
            ),
        )
        neighbourhoods = np.column_stack(
            [layout.nodes(block) << 1, neighbours.astype(np.uint32)]
        )
        for split in range(min(tasks_per_block, len(neighbourhoods))):
            yield {
                "to": split * layout.blocks + block,
                "seats": neighbourhoods[split::tasks_per_block],
            }

    return shuffle_and_map(
        [graph, _reverse_links(graph, layout, iteration)],
        layout.blocks,
        build_for_block,
        "to long, seats binary",
    )


def _run_local_joins(
    seats: DataFrame,
    num_tasks: int,
    blocks: DataFrame,
    graph: DataFrame,
    layout: BlockLayout,
    degree: int,
) -> DataFrame:
    """Generate candidate links within each neighbourhood in ``seats``. A vector is shuffled once per task that needs it."""

    def request_vectors(rows: Rows) -> Rows:
        for row in rows:
            nodes = np.sort(decode_link_nodes(np.frombuffer(row["seats"], np.uint32)))
            nodes = nodes[np.diff(nodes, append=np.uint32(NO_NODE)) > 0]
            for block, indices in group_indices_by_key(nodes % layout.blocks):
                yield {"to": block, "task": row["to"], "nodes": nodes[indices]}

    def look_up_vectors(rows: Rows) -> Rows:
        rows = list(rows)
        vectors = layout.vectors(concat_binary_column(rows, "vectors", np.uint8))
        radii = decode_squared_distances(
            concat_binary_column(rows, "lists", np.uint64)[degree - 1 :: degree]
        )
        for row in filter_non_null(rows, "task"):
            indices = np.frombuffer(row["nodes"], np.uint32) // layout.blocks
            yield {
                "to": row["task"],
                "nodes": row["nodes"],
                "radii": radii[indices],
                "vectors": vectors.take(indices, 0),
            }

    def generate_candidates(rows: Rows) -> Rows:
        rows = list(rows)
        nodes = concat_binary_column(rows, "nodes", np.uint32)
        radii = concat_binary_column(rows, "radii", np.float64)
        vectors = upcast_for_squaring(
            layout.vectors(concat_binary_column(rows, "vectors", np.uint8))
        )
        neighbourhoods = concat_binary_column(rows, "seats", np.uint32).reshape(
            -1, 2 * degree + 1
        )
        rows.clear()
        neighbourhoods = neighbourhoods[
            np.argsort(
                (decode_link_nodes(neighbourhoods) == NO_NODE).sum(axis=1),
                kind="stable",
            )
        ]
        members = np.append(np.argsort(nodes), -1)[
            np.unique(decode_link_nodes(neighbourhoods), return_inverse=True)[1]
        ]
        members = members.reshape(neighbourhoods.shape)
        is_new = (neighbourhoods & 1).astype(bool)
        chunk_size = max(
            1,
            VALUES_PER_CHUNK
            // (members.shape[1] * max(members.shape[1], layout.dimensions)),
        )
        pending = []
        for start in range(0, len(members), chunk_size):
            pending.append(
                _find_close_pairs(
                    vectors,
                    radii,
                    members[start : start + chunk_size],
                    is_new[start : start + chunk_size],
                )
            )
            if (
                start + chunk_size >= len(members)
                or sum(pairs[0].nbytes for pairs in pending) >= BATCH_BYTES
            ):
                sources, targets, sq_distances = map(np.concatenate, zip(*pending))
                pending.clear()
                yield from layout.offers(
                    nodes[sources], encode_new_links(sq_distances, nodes[targets])
                )

    requests = map_partition_rows(
        seats, request_vectors, "to long, task long, nodes binary"
    )
    responses = shuffle_and_map(
        [requests, blocks, graph],
        layout.blocks,
        look_up_vectors,
        "to long, nodes binary, radii binary, vectors binary",
    )
    return shuffle_and_map([seats, responses], num_tasks, generate_candidates, _OFFERS)


def _find_close_pairs(
    vectors: np.ndarray, radii: np.ndarray, members: np.ndarray, fresh: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs, with squared distances, where either node is new and the second is within the first's radius.

    Each row of ``members`` starts with its centre node. Centring on it preserves precision far from the origin.
    """
    width = max(1, (members >= 0).sum(axis=1).max() - 1)
    centres = members[:, :1]
    members = members[:, 1 : width + 1]
    fresh = fresh[:, 1 : width + 1].ravel()
    centred = vectors.take(members, 0) - vectors[centres]
    half_sq_norms = np.where(
        members < 0, np.inf, np.einsum("csd,csd->cs", centred, centred) / 2
    )
    scores = half_sq_norms[:, None, :] - centred @ np.ascontiguousarray(
        centred.transpose(0, 2, 1)
    )
    thresholds = np.where(members < 0, 0, radii[members]) / 2 - half_sq_norms
    close_pairs = np.flatnonzero(
        scores
        < np.minimum(thresholds, np.finfo(scores.dtype).max).astype(scores.dtype)[
            :, :, None
        ]
    )
    first = close_pairs // width
    members = members.ravel()
    second = first // width * width + close_pairs - first * width
    is_new = (first != second) & (fresh[first] | fresh[second])
    return (
        members[first[is_new]],
        members[second[is_new]],
        2
        * (scores.ravel()[close_pairs[is_new]] + half_sq_norms.ravel()[first[is_new]]),
    )


def _with_search_targets(
    blocks: DataFrame,
    graph: DataFrame,
    long_links: DataFrame,
    layout: BlockLayout,
    degree: int,
) -> DataFrame:
    """Build each node's search adjacency list from its outgoing, shortest incoming and long-range links."""

    def combine_links(rows: Rows) -> Rows:
        block, incoming, other_rows = _merge_block_candidates(rows, layout, degree)
        lists = [
            np.frombuffer(row["lists"], np.uint64).reshape(len(incoming), -1)
            for row in filter_non_null(other_rows, "lists")
        ]
        links = np.full((len(incoming), 2 * degree + _LONG_LINKS), NO_LINK)
        _add(links, np.hstack([incoming, *lists]))
        yield {
            "to": block,
            "vectors": concat_binary_column(other_rows, "vectors", np.uint8),
            "targets": decode_link_nodes(links),
        }

    tables = [blocks, graph, _reverse_links(graph, layout), long_links]
    return shuffle_and_map(
        tables, layout.blocks, combine_links, "to long, vectors binary, targets binary"
    )
