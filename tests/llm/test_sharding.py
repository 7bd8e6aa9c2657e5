"""Test Hilbert curve indexing, shard balance and data skipping."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise.llm import queries
from lotwise.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_extra_columns


def assert_balanced_contiguous_shards(
    assignments: list[tuple[int, int, int]], num_shards: int
) -> None:
    """Assert that sorted (shard, slot, curve index) rows form balanced shards with contiguous slots in curve order."""
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(assignments) and max(counts) - min(counts) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a[2] <= b[2] for a, b in pairwise(assignments))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = table(
        spark,
        [(list(cell),) for cell in product(range(2**bits), repeat=dimensions)],
        "point array<long>",
    )
    indexed_cells = collect_sorted_rows(
        cells.select(
            hilbert_index(F.col("point"), dimensions, bits).alias("index"), "point"
        )
    )
    assert [index for index, _ in indexed_cells] == list(
        range(2 ** (bits * dimensions))
    )
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1
        for (_, a), (_, b) in pairwise(indexed_cells)
    )


def test_filter_on_either_skewed_dimension_skips_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, rng.lognormvariate(0, 3), f"host{rng.randrange(1000):03}")
        for n in range(6_400)
    ]
    docs = table(spark, rows, "doc_id long, length double, host string")
    write_shards(
        assign_hilbert_shards(docs, ["length", "host"], 64),
        ["length", "host"],
        str(tmp_path),
    )
    bounds = spark.read.parquet(str(tmp_path / "bounds"))
    assert bounds.where("1.7 BETWEEN length.min AND length.max").count() <= 16
    assert bounds.where("'host300' BETWEEN host.min AND host.max").count() <= 16
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "rows")), *docs.columns)
        == rows
    )


def test_shards_stay_balanced_with_edge_case_rows_and_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(n, "hot", 1.0, "copy") for n in range(300)] + [
        (None, None, None, None),
        (7, "a", float("inf"), ""),
    ] * 3
    rows += [
        (500 + n, f"s{n % 4}", float(n), text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, rows, "doc_id long, source string, value double, text string")
    docs = with_extra_columns(
        docs, "point", "place", "run", "partition", "count", "slot"
    )
    sharded = assign_hilbert_shards(docs, ["source", "value"], 7)
    assert_balanced_contiguous_shards(
        collect_sorted_rows(sharded, "shard", "slot", "curve_index"), 7
    )
    assert collect_sorted_rows(sharded, *docs.columns[:-1]) == collect_sorted_rows(
        docs.drop("slot")
    )
    assert collect_sorted_rows(
        assign_hilbert_shards(docs.repartition(5), ["source", "value"], 7)
    ) == collect_sorted_rows(sharded)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded = assign_hilbert_shards(
        table(spark, [(n, "text") for n in range(count)]), ["text"], 40
    )
    assert_balanced_contiguous_shards(
        collect_sorted_rows(sharded, "shard", "slot", "curve_index"), 40
    )
    assert sharded.count() == count


def test_query_assigns_every_document_to_a_shard(spark, data_root):
    result = queries.shard_assignment(spark, str(data_root / "sf0.01"))
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    texts = sorted((doc["doc_id"], doc["text"].encode()) for doc in docs)
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == expected
    assert_balanced_contiguous_shards(
        collect_sorted_rows(result, "shard", "slot", "curve_index"), 40
    )
