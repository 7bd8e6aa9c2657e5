"""Utilities for storing a vector graph in Spark DataFrames with one row per block of nodes.

With one row per link, Spark's per-row overhead would far exceed the cost of computing the distance. Instead, all data
sent from one task to another is packed into a single row, as arrays in binary columns, and the ``to`` column holds the
id of the destination shuffle partition.

A link is encoded as a 64-bit integer: the upper 32 bits of the double-precision squared distance, the target node id,
and a low bit that flags the link as new. Links therefore sort by distance (to six significant digits), then by node.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.arrays import Batches, counts_to_offsets
from lotwise.plans.joins import union_by_name

Rows = Iterator[dict]

# Size limits: vector components per task, elements per working array, and bytes per Arrow batch.
TASK_VALUES = 1 << 24
VALUES_PER_CHUNK = 1 << 17
BATCH_BYTES = 1 << 23
# Number of bits used for a node's local index within its block.
LOCAL_INDEX_BITS = 15

NO_NODE = (1 << 31) - 1
NEW_LINK_FLAG = np.uint64(1)
NO_LINK = np.float64(np.inf).view(np.uint64) | np.uint64(NO_NODE << 1)
_HIGH_32_MASK = np.uint64(0xFFFFFFFF << 32)


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin assignment of zero-based node ids to blocks. ``dtype`` is the element type of the vectors."""

    node_count: int
    dimensions: int
    dtype: str
    blocks: int

    @classmethod
    def over(
        cls, num_cores: int, node_count: int, dimensions: int, dtype: str
    ) -> BlockLayout:
        """Create a layout with bounded block size and, unless there are few nodes, an equal number of blocks per core."""
        if node_count > NO_NODE:
            raise ValueError(
                f"an index holds at most {NO_NODE} distinct vectors, not {node_count}"
            )
        max_block_size = max(
            1, min(1 << LOCAL_INDEX_BITS, TASK_VALUES // (4 * dimensions))
        )
        balanced_block_count = num_cores * math.ceil(
            node_count / max_block_size / num_cores
        )
        return cls(
            node_count,
            dimensions,
            dtype,
            max(
                1,
                min(
                    balanced_block_count,
                    math.ceil(node_count / min(max_block_size, 1024)),
                ),
            ),
        )

    def nodes(self, block_id: int) -> np.ndarray:
        """Return the node ids in a block, ordered by local index."""
        return np.arange(block_id, self.node_count, self.blocks, dtype=np.uint32)

    def vectors(self, data: bytes) -> np.ndarray:
        """Decode a binary value into a 2-D array of vectors."""
        return np.frombuffer(data, self.dtype).reshape(-1, self.dimensions)

    def offers(self, nodes: np.ndarray, links: np.ndarray) -> Rows:
        """Yield rows that route each node's candidate link, or row of links, to the block containing that node."""
        local_indices, block_ids = np.divmod(nodes, self.blocks)
        for block_id, indices in group_indices_by_key(block_ids):
            yield {
                "to": block_id,
                "places": local_indices[indices].astype(np.uint16),
                "links": links[indices],
            }


def map_partition_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition. NumPy arrays in the output rows are serialised to binary values."""

    def process_partition(batches: Batches) -> Batches:
        def iter_rows(batch: pa.RecordBatch | None) -> Rows:
            while batch is not None:
                yield from batch.to_pylist()
                batch = next(batches, None)

        first_batch = next(batches, None)
        buffer = []
        buffered_bytes = 0
        for row in () if first_batch is None else func(iter_rows(first_batch)):
            buffer.append(
                {
                    name: x.tobytes() if isinstance(x, np.ndarray) else x
                    for name, x in row.items()
                }
            )
            buffered_bytes += sum(getattr(x, "nbytes", 8) for x in row.values())
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return df.mapInArrow(process_partition, schema)


def shuffle_and_map(
    dfs: Sequence[DataFrame],
    num_partitions: int,
    func: Callable[[Rows], Rows],
    schema: str,
) -> DataFrame:
    """Union ``dfs``, repartition by ``to`` and apply ``func`` to each partition.

    The values of ``to`` must lie in a range of ``num_partitions`` consecutive integers.
    """
    combined_df = union_by_name(dfs)
    return map_partition_rows(
        combined_df.repartitionById(num_partitions, combined_df["to"].cast("int")),
        func,
        schema,
    )


def filter_non_null(rows: Sequence[dict], column: str) -> list[dict]:
    """Return the rows in which ``column`` is present and not null."""
    return [row for row in rows if row.get(column) is not None]


def concat_binary_column(
    rows: Sequence[dict], column: str, dtype: type | str
) -> np.ndarray:
    """Concatenate the non-null values of a binary column into one array."""
    return np.frombuffer(
        b"".join(row[column] for row in filter_non_null(rows, column)), dtype
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs. Keys must be small non-negative integers."""
    order = _stable_argsort(keys)
    counts = np.bincount(keys)
    offsets = counts_to_offsets(counts)
    return (
        (key, order[offsets[key] : offsets[key + 1]])
        for key in np.flatnonzero(counts).tolist()
    )


def upcast_for_squaring(vectors: np.ndarray) -> np.ndarray:
    """Upcast the vectors to float64 if their squares could overflow or underflow in float32."""
    sq_norms = np.einsum("nd,nd->n", vectors, vectors)
    return (
        vectors
        if ((sq_norms > 1e-20) & (sq_norms < 1e30)).all()
        else vectors.astype(np.float64, copy=False)
    )


def encode_new_links(sq_distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Encode squared distances and target nodes as links flagged as new."""
    bits = np.abs(np.fmin(sq_distances, np.inf), dtype=np.float64).view(np.uint64)
    return (bits & _HIGH_32_MASK) | (nodes.astype(np.uint64) << 1) | NEW_LINK_FLAG


def decode_link_nodes(links: np.ndarray) -> np.ndarray:
    """Return the target node id of each link."""
    return links.astype(np.uint32) >> 1


def decode_squared_distances(links: np.ndarray) -> np.ndarray:
    """Return the squared distance of each link."""
    return (links & _HIGH_32_MASK).view(np.float64)


def merge_shortest_links(link_lists: np.ndarray, rows: Sequence[dict]) -> None:
    """Merge each row's ``links`` in place into the sorted ``link_lists`` indexed by ``places``, keeping the shortest.

    Each list is deduplicated by target node, preferring an existing link over a new one.
    """
    list_indices = concat_binary_column(rows, "places", np.uint16)
    links = concat_binary_column(rows, "links", np.uint64)
    if not len(links):
        return
    counts = np.bincount(list_indices) * (len(links) // len(list_indices))
    links = links.reshape(len(list_indices), -1)[_stable_argsort(list_indices)].ravel()
    offsets = counts_to_offsets(counts)
    pending = np.argsort(-counts)[: np.count_nonzero(counts)]
    width = link_lists.shape[1]
    while len(pending):
        max_count = counts[pending[0]]
        chunk, pending = np.split(
            pending, [max(1, VALUES_PER_CHUNK // (max_count + width))]
        )
        candidates = links[
            offsets[chunk, None]
            + np.minimum(np.arange(max_count), counts[chunk, None] - 1)
        ]
        by_node = np.sort(_swap_halves(np.hstack([link_lists[chunk], candidates])))
        by_node[:, 1:][(by_node[:, 1:] ^ by_node[:, :-1]) >> 33 == 0] = _swap_halves(
            NO_LINK
        )
        link_lists[chunk] = np.sort(_swap_halves(by_node))[:, :width]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def _swap_halves(links: np.ndarray) -> np.ndarray:
    return (links << 32) | (links >> 32)
