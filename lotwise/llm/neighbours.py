"""Approximate nearest neighbour (ANN) search: a k-NN graph built with NN-descent and queried with greedy beam search.

The search keeps a beam of the closest nodes visited by each query and expands their links until no closer node is
found. Larger or harder indexes need a wider beam, so the search estimates its recall on a sample of queries and widens
the beam until the target recall is reached.

The graph is stored as a table with one row per block of nodes. Each build pass and each search step runs a few
shuffles and checkpoints the result to shared storage, so no single machine holds the whole index and losing an
executor only requires recomputing one step.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.arrays import Batches, counts_to_offsets, to_list_array, mix64
from lotwise.llm.descent import build_knn_graph
from lotwise.llm.frames import prompt_shuffle_cleanup
from lotwise.llm.node_blocks import (
    BATCH_BYTES,
    NEW_LINK_FLAG,
    NO_LINK,
    NO_NODE,
    LOCAL_INDEX_BITS,
    VALUES_PER_CHUNK,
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
from lotwise.plans.joins import skew_aware_join, top_n_per_group
from lotwise.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
)

# Target number of entry points into the graph per query.
_ENTRY_GROUP = 256
# Queries per batch (one row each batch), and the maximum nodes a query expands per step. The rest are deferred.
_PARTY = 256
_STRIDE = 256
# Recall plateaus once less than this fraction of the beam entries remains to be expanded.
_NEARLY_DONE = 0.05
# Tolerance factor for floating-point differences between two computations of the same squared distance.
_ROUNDING = 1 + 1e-5
_PLACE_MASK = (1 << LOCAL_INDEX_BITS) - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTIES = "to long, ids binary, queries binary, homes binary, radii binary, wanted binary, beams binary"
_VISITS = "to long, party long, visits binary"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph-based approximate nearest neighbour index.

    ``points`` maps each distinct ``vector`` to its ``node``, and ``members`` maps each ``vec_id`` to its ``node``.
    Node ids are assigned in order of each node's smallest ``vec_id``. ``blocks`` holds the packed graph used for search.
    """

    points: DataFrame
    members: DataFrame
    blocks: DataFrame
    layout: BlockLayout

    @property
    def node_count(self) -> int:
        """The number of distinct vectors."""
        return self.layout.node_count

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.layout.dimensions

    @property
    def nodes(self) -> DataFrame:
        """``points`` joined with each node's adjacency list, ``links``."""
        links_df = self.blocks.select("to", "targets")
        decode_links = partial(_decode_node_links, layout=self.layout)
        return self.points.join(
            links_df.mapInArrow(decode_links, "node long, links array<long>"), "node"
        )


def build_index(
    vectors: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.15,
    max_passes: int = 20,
) -> NeighbourIndex:
    """Build a graph linking each ``embedding`` to roughly its ``degree`` nearest neighbours, plus reverse links.

    Distances are Euclidean. Iteration stops once the fraction of new links falls below ``convergence_threshold``.
    Identical vectors are deduplicated into one node, so duplicates cannot displace other neighbours.

    A row is dropped if its ``vec_id`` is null, or if its vector is null, empty, all zero, contains a null or
    non-finite component, or does not have the most common length. For duplicate ids, the lexicographically smallest
    vector is kept. Other columns are ignored, and empty input produces an index that returns no results.

    The graph is initialised from pivots, a sample of at most about a million vector components. Sampling only affects
    initialisation; every valid row is indexed.
    """
    spark = vectors.sparkSession
    valid_df = materialize(_clean_vectors(vectors))
    most_common = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions = most_common["length"] if most_common else 1
    valid_df = valid_df.where(F.size("vector") == dimensions)
    points_df, node_count = _assign_node_ids(
        valid_df.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    )
    dtype = (
        "float32" if dict(valid_df.dtypes)["vector"] == "array<float>" else "float64"
    )
    layout = BlockLayout.over(
        spark.sparkContext.defaultParallelism, node_count, dimensions, dtype
    )

    def build_graph() -> DataFrame:
        partitioned_df = points_df.repartitionById(
            layout.blocks, F.col("node").cast("int")
        )
        blocks_df = materialize(
            partitioned_df.mapInArrow(_pack_vector_block, "to long, vectors binary")
        )
        if not node_count:
            return blocks_df.withColumn("targets", F.lit(b""))
        return build_knn_graph(
            blocks_df, layout, degree, convergence_threshold, max_passes
        )

    with _large_row_conf(spark):
        blocks_df = materialize_result(spark, build_graph)
    return NeighbourIndex(
        points_df,
        _with_node_id(valid_df, points_df).select("vec_id", "node"),
        blocks_df,
        layout,
    )


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 160,
    min_recall: float = 0.95,
    probes: int = 128,
    max_beam: int = 20_480,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    ``queries`` must have ``vec_id`` and ``embedding`` columns and is validated as in :func:`build_index`. Queries do
    not need to be in the index, and a query never matches the row with its own id. ``score`` is the exact Euclidean
    distance in double precision, and ties are broken by the smaller id.

    A wider ``beam`` improves recall at a higher cost. Recall is estimated against a brute-force search for at most
    ``probes`` queries, sampled by id hash. While it is below ``min_recall``, the search continues for all queries with
    double the beam width; a warning is logged if ``max_beam`` is still not enough. Brute-force results are only used
    to estimate recall and are never returned.
    """
    spark = queries.sparkSession
    width = max(beam, k + 1)
    query_df = (
        _clean_vectors(queries)
        .where(F.size("vector") == index.dimensions)
        .withColumnRenamed("vec_id", "query_id")
    )
    query_df = materialize(query_df)
    query_count = query_df.count()
    max_width = min(max_beam, index.node_count)
    num_batches = max(
        1,
        math.ceil(query_count / _PARTY),
        min(spark.sparkContext.defaultParallelism, query_count // 64),
    )

    checkpointer = IterationCheckpointer()
    with _large_row_conf(spark):
        state_df = checkpointer.advance(
            _build_query_batches(
                index,
                query_df,
                _compute_ground_truth_radii(index, query_df, probes, k),
                num_batches,
            )
        )
        visits = _select_entry_points(state_df, index.layout)
        while True:
            state_df = checkpointer.advance(
                _update_beams(state_df, visits, index, num_batches, width)
            )
            frontier_size, hits, expected_hits = (
                state_df.groupBy().sum("following", "hits", "sought").fillna(0).first()
            )
            recall = hits / expected_hits if expected_hits else 1.0
            _log.info(
                "recall is %.3f with a beam of %d and %d nodes to follow",
                recall,
                width,
                frontier_size,
            )
            if recall < min_recall and width < max_width:
                if frontier_size <= _NEARLY_DONE * query_count * min(width, _STRIDE):
                    width = min(2 * width, max_beam)
            elif not frontier_size:
                break
            visits = _expand_frontier(state_df, index, num_batches)
        candidates_df = checkpointer.advance(_select_rerank_candidates(state_df, k + 1))
    if recall < min_recall:
        _log.warning(
            "recall stays at %.3f, below %.3f; raise max_beam or the index's degree",
            recall,
            min_recall,
        )

    candidates_df = candidates_df.join(
        query_df.withColumnRenamed("vector", "query"), "query_id"
    )
    candidates_df = skew_aware_join(candidates_df, index.points, "node").select(
        "query_id", "node", _euclidean_distance().alias("distance")
    )
    top_members_df = top_n_per_group(index.members, ["node"], ["vec_id"], k + 1).drop(
        "rank"
    )
    matches_df = skew_aware_join(candidates_df, top_members_df, "node").where(
        F.col("vec_id") != F.col("query_id")
    )
    ranked_df = top_n_per_group(matches_df, ["query_id"], ["distance", "vec_id"], k)
    return ranked_df.select(
        "query_id", "rank", "vec_id", F.col("distance").alias("score")
    )


@contextmanager
def _large_row_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size in bytes and enable eager cleanup of shuffle files."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        with prompt_shuffle_cleanup(spark):
            yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    valid_df = vectors.where(is_valid & F.col("vec_id").isNotNull())
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _with_node_id(df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Add the ``node`` id of each row's ``vector``, dropping rows whose vector is not in the graph."""
    join_key = F.xxhash64("vector").alias("key")
    lookup_df = points_df.select(join_key, "node", F.col("vector").alias("known"))
    return skew_aware_join(
        df.select("*", join_key),
        lookup_df,
        "key",
        where=[F.col("vector") == F.col("known")],
    )


def _assign_node_ids(points_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign consecutive ``node`` ids in ``vec_id`` order, and return the result with the node count."""
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(points_df.orderBy("vec_id").withColumns(position_cols))
    partition_stats = {
        pid: stats
        for pid, *stats in sorted_df.groupBy("part")
        .agg(F.min("row"), F.count("*"))
        .collect()
    }
    min_row_ids, counts = np.array(
        [
            partition_stats.get(pid, (0, 0))
            for pid in range(max(partition_stats, default=0) + 1)
        ]
    ).T
    offset = F.get(F.lit(counts_to_offsets(counts)[:-1] - min_row_ids), "part")
    return sorted_df.select((F.col("row") + offset).alias("node"), "vector"), int(
        counts.sum()
    )


def _pack_vector_block(batches: Batches) -> Batches:
    if batches := list(batches):
        points = pa.Table.from_batches(batches).sort_by("node")
        vectors = pc.list_flatten(points["vector"]).to_numpy()
        yield pa.record_batch(
            {"to": [points["node"][0].as_py()], "vectors": [vectors.tobytes()]}
        )


def _decode_node_links(batches: Batches, layout: BlockLayout) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        nodes = layout.nodes(row["to"]).astype(np.int64)
        targets = (
            np.frombuffer(row["targets"], np.uint32)
            .reshape(len(nodes), -1)
            .astype(np.int64)
        )
        is_valid = targets != NO_NODE
        yield pa.record_batch(
            {
                "node": nodes,
                "links": to_list_array(targets[is_valid], is_valid.sum(axis=1)),
            }
        )


def _build_query_batches(
    index: NeighbourIndex,
    query_df: DataFrame,
    ground_truth_df: DataFrame,
    num_batches: int,
) -> DataFrame:
    """Pack the queries into one row per batch, with exact-match nodes (``homes``), probe ground truth and empty beams."""

    def pack_batch(batch: pa.Table) -> pa.Table:
        columns = [
            batch["query_id"],
            pc.list_flatten(batch["vector"]),
            batch["node"],
            batch["radius"],
            batch["wanted"],
        ]
        names = ("ids", "queries", "homes", "radii", "wanted")
        packed = {
            name: [column.to_numpy().tobytes()] for name, column in zip(names, columns)
        }
        return pa.table({"to": batch["to"][:1], **packed, "beams": [b""]})

    exact_matches_df = _with_node_id(query_df, index.points).select("query_id", "node")
    enriched_df = query_df.join(exact_matches_df, "query_id", "left").join(
        F.broadcast(materialize(ground_truth_df)), "query_id", "left"
    )
    enriched_df = enriched_df.fillna({"node": NO_NODE, "radius": 0.0, "wanted": 0})
    bucketed_df = enriched_df.withColumn(
        "to", F.pmod(F.xxhash64("query_id"), F.lit(num_batches))
    )
    return bucketed_df.groupBy("to").applyInArrow(pack_batch, _PARTIES)


def _group_visits_by_block(
    slots: np.ndarray, nodes: np.ndarray, layout: BlockLayout
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(block, visits)`` pairs, given one row of ``nodes`` per query slot.

    A visit packs a query's slot (its index in the batch) and a node's local index in its block into one integer.
    """
    is_valid = nodes != NO_NODE
    slots, nodes = np.repeat(
        slots.astype(np.uint32) << LOCAL_INDEX_BITS, is_valid.sum(axis=1)
    ), nodes[is_valid].astype(np.uint32)
    local_indices = nodes // layout.blocks
    visits = slots | local_indices
    return (
        (block, visits[indices])
        for block, indices in group_indices_by_key(
            nodes - local_indices * layout.blocks
        )
    )


def _select_entry_points(state_df: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return each query's initial visits: a small pseudo-random sample of nodes, plus its exact match if one exists."""
    stride = max(1, layout.node_count // _ENTRY_GROUP)

    def sample_entry_points(rows: Rows) -> Rows:
        for row in rows:
            ids = np.frombuffer(row["ids"], np.int64)
            range_starts = np.arange(0, layout.node_count, stride, dtype=np.uint64)
            entry_nodes = (
                range_starts + mix64(mix64(ids)[:, None] + range_starts) % stride
            ).astype(np.int64)
            entry_nodes = np.where(
                entry_nodes < layout.node_count, entry_nodes, NO_NODE
            )
            nodes = np.column_stack(
                [entry_nodes, np.frombuffer(row["homes"], np.int64)]
            )
            for block, visits in _group_visits_by_block(
                np.arange(len(ids)), nodes, layout
            ):
                yield {"to": block, "party": row["to"], "visits": visits}

    return map_partition_rows(
        state_df.select("to", "ids", "homes"), sample_entry_points, _VISITS
    )


def _route_to_blocks(
    dfs: list[DataFrame], blocks: DataFrame, layout: BlockLayout, num_batches: int
) -> tuple[list[DataFrame], int]:
    """Return the DataFrames and the partition count needed to co-partition ``dfs`` with ``blocks``.

    When there are many query batches, each block is replicated and the batches are spread across the replicas.
    """
    num_replicas = math.ceil(num_batches / (2 * layout.blocks))
    num_partitions = num_replicas * layout.blocks
    replicated_df = blocks.withColumn(
        "to",
        F.explode(F.sequence("to", F.lit(num_partitions - 1), F.lit(layout.blocks))),
    )
    salted_key = F.col("to") + F.col("party") % num_replicas * layout.blocks
    return [
        replicated_df,
        *(df.withColumn("to", salted_key) for df in dfs),
    ], num_partitions


def _expand_frontier(
    state_df: DataFrame, index: NeighbourIndex, num_batches: int
) -> DataFrame:
    """Return visits to all neighbours of the nodes in each query's ``frontier``."""
    layout = index.layout

    def visit_neighbours(rows: Rows) -> Rows:
        rows = list(rows)
        targets = concat_binary_column(rows, "targets", np.uint32).reshape(
            len(layout.nodes(rows[0]["to"] % layout.blocks)), -1
        )
        for row in filter_non_null(rows, "visits"):
            frontier = np.frombuffer(row["visits"], np.uint32)
            for block, visits in _group_visits_by_block(
                frontier >> LOCAL_INDEX_BITS, targets[frontier & _PLACE_MASK], layout
            ):
                yield {"to": block, "party": row["party"], "visits": visits}

    frontier_df = state_df.select(F.col("to").alias("party"), F.inline("frontier"))
    return shuffle_and_map(
        *_route_to_blocks(
            [frontier_df], index.blocks.select("to", "targets"), layout, num_batches
        ),
        visit_neighbours,
        _VISITS,
    )


def _update_beams(
    state_df: DataFrame,
    visits: DataFrame,
    index: NeighbourIndex,
    num_batches: int,
    width: int,
) -> DataFrame:
    """Compute distances for ``visits``, merge closer nodes into the beams and select the next ``frontier``.

    Each query is shuffled to a block only once, regardless of how many nodes it visits there. When a beam is widened,
    all of its nodes are expanded again.
    """
    layout = index.layout

    def score_visits(rows: Rows) -> Rows:
        rows = list(rows)
        visits_by_batch = defaultdict(list)
        vectors = upcast_for_squaring(
            layout.vectors(concat_binary_column(rows, "vectors", np.uint8))
        )
        for row in filter_non_null(rows, "visits"):
            visits_by_batch[row["party"]].append(row)
        for row in filter_non_null(rows, "queries"):
            visited = np.sort(
                concat_binary_column(visits_by_batch[row["party"]], "visits", np.uint32)
            )
            visited = np.append(visited[:1], visited[1:][visited[1:] != visited[:-1]])
            slots = visited >> LOCAL_INDEX_BITS
            local_indices = visited & _PLACE_MASK
            component_bytes = len(row["queries"]) // (row["size"] * layout.dimensions)
            queries = np.frombuffer(row["queries"], f"f{component_bytes}").reshape(
                row["size"], -1
            )
            sq_distances = _compute_squared_distances(
                upcast_for_squaring(queries), slots, vectors, local_indices
            )
            is_candidate = sq_distances <= (
                np.frombuffer(row["farthest"])[slots] if row["farthest"] else np.inf
            )
            links = encode_new_links(
                sq_distances[is_candidate],
                local_indices[is_candidate] * layout.blocks + row["to"] % layout.blocks,
            )
            yield {
                "to": row["party"],
                "places": slots[is_candidate].astype(np.uint16),
                "links": links,
            }

    def merge_candidates(rows: Rows) -> Rows:
        rows = list(rows)
        (state,) = filter_non_null(rows, "ids")
        expected_hits = np.frombuffer(state["wanted"], np.int64)
        prev_beams = np.frombuffer(state["beams"], np.uint64).reshape(
            len(expected_hits), -1
        )
        beams = np.full((len(expected_hits), width), NO_LINK)
        beams[:, : prev_beams.shape[1]] = prev_beams | (
            (prev_beams != NO_LINK) & (prev_beams.shape[1] < width)
        )
        merge_shortest_links(beams, rows)
        in_frontier = (beams & NEW_LINK_FLAG).astype(bool)
        in_frontier &= in_frontier.cumsum(axis=1) <= _STRIDE
        visits_by_block = _group_visits_by_block(
            np.nonzero(in_frontier)[0],
            decode_link_nodes(beams[in_frontier])[:, None],
            layout,
        )
        frontier = [
            {"to": block, "visits": block_visits.tobytes()}
            for block, block_visits in visits_by_block
        ]
        sq_distances = decode_squared_distances(beams)
        radii = np.frombuffer(state["radii"])
        within_radius = (sq_distances > 0) & (
            sq_distances <= _ROUNDING * np.square(radii)[:, None]
        )
        yield {
            name: state[name]
            for name in ("to", "ids", "queries", "homes", "radii", "wanted")
        } | {
            "beams": beams ^ in_frontier,
            "farthest": _ROUNDING * sq_distances[:, -1],
            "frontier": frontier or [{"to": 0, "visits": b""}],
            "following": int(in_frontier.sum()),
            "hits": int(np.minimum(within_radius.sum(axis=1), expected_hits).sum()),
            "sought": int(expected_hits.sum()),
        }

    query_df = state_df.select(
        F.col("to").alias("party"),
        (F.length("ids") / 8).cast("long").alias("size"),
        "queries",
        "farthest" if "farthest" in state_df.columns else F.lit(b"").alias("farthest"),
    )
    query_df = query_df.withColumn(
        "to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(layout.blocks - 1)))
    )
    shuffle_args = _route_to_blocks(
        [visits, query_df], index.blocks.select("to", "vectors"), layout, num_batches
    )
    candidates_df = shuffle_and_map(
        *shuffle_args, score_visits, "to long, places binary, links binary"
    )
    progress_schema = "farthest binary, frontier array<struct<to:long,visits:binary>>, following long, hits long, sought long"
    return shuffle_and_map(
        [state_df.drop("frontier"), candidates_df],
        num_batches,
        merge_candidates,
        f"{_PARTIES}, {progress_schema}",
    )


def _compute_squared_distances(
    queries: np.ndarray, slots: np.ndarray, vectors: np.ndarray, places: np.ndarray
) -> np.ndarray:
    sq_distances = np.empty(len(slots))
    chunk_size = max(1, VALUES_PER_CHUNK // (2 * vectors.shape[1]))
    vectors = vectors.astype(np.result_type(queries, vectors), copy=False)
    for start in range(0, len(slots), chunk_size):
        diffs = vectors.take(places[start : start + chunk_size], 0)
        diffs -= queries.take(slots[start : start + chunk_size], 0)
        sq_distances[start : start + chunk_size] = np.einsum("nd,nd->n", diffs, diffs)
    return sq_distances


def _select_rerank_candidates(state_df: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` nodes, plus any within the rounding tolerance of the cutoff distance."""

    def select_candidates(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            beams = np.frombuffer(row["beams"], np.uint64).reshape(len(ids), -1)
            is_candidate = (beams != NO_LINK) & (
                decode_squared_distances(beams)
                <= _ROUNDING * decode_squared_distances(beams[:, count - 1, None])
            )
            nodes = decode_link_nodes(beams[is_candidate]).astype(np.int64)
            yield pa.record_batch(
                {"query_id": np.repeat(ids, is_candidate.sum(axis=1)), "node": nodes}
            )

    return state_df.select("ids", "beams").mapInArrow(
        select_candidates, "query_id long, node long"
    )


def _compute_ground_truth_radii(
    index: NeighbourIndex, query_df: DataFrame, probes: int, k: int
) -> DataFrame:
    """Compute brute-force ground truth for a sample of at most ``probes`` queries.

    ``radius`` encloses a query's ``k`` nearest nodes, excluding exact matches. ``wanted`` is the number of those nodes.
    """
    sample = (
        query_df.orderBy(F.xxhash64("query_id"))
        .limit(probes)
        .select("query_id", "vector")
        .toArrow()
    )
    vectors = (
        pc.list_flatten(sample["vector"])
        .to_numpy()
        .reshape(len(sample), index.dimensions)
        .astype(np.float64)
    )
    scan_partition = partial(
        _compute_top_k_distances, ids=sample["query_id"].to_numpy(), probes=vectors, k=k
    )
    distances_df = index.points.select("vector").mapInArrow(
        scan_partition, "query_id long, distance double"
    )
    nearest_df = top_n_per_group(
        distances_df.where(F.col("distance") < math.inf), ["query_id"], ["distance"], k
    )
    return nearest_df.groupBy("query_id").agg(
        F.max("distance").alias("radius"), F.count("*").alias("wanted")
    )


def _compute_top_k_distances(
    batches: Batches, ids: np.ndarray, probes: np.ndarray, k: int
) -> Batches:
    """Yield each probe's ``k`` smallest positive distances to the nodes in one partition, padded with infinity."""
    top_k = np.full((len(ids), k), np.inf)
    chunk_size = max(1, VALUES_PER_CHUNK // max(probes.size, 1))
    for batch in batches:
        vectors = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), probes.shape[1])
        )
        for start in range(0, len(vectors), chunk_size):
            diffs = probes[:, None] - vectors[start : start + chunk_size]
            distances = np.sqrt(np.einsum("pnd,pnd->pn", diffs, diffs))
            top_k = np.partition(
                np.hstack([top_k, np.where(distances > 0, distances, np.inf)]),
                k,
                axis=1,
            )[:, :k]
    yield pa.record_batch({"query_id": np.repeat(ids, k), "distance": top_k.ravel()})


def _euclidean_distance() -> Column:
    diffs = F.zip_with(
        "query", "vector", lambda a, b: a.cast("double") - b.cast("double")
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
