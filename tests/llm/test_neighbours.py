"""Test nearest-neighbour graph construction and search against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lotwise.llm import descent, neighbours
from lotwise.llm.neighbours import build_index, search
from lotwise.sources import scratch
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import table, with_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list], queries: dict[int, list], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        nearest = sorted(
            (math.dist(query, vector), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        )
        rows += [
            (query_id, rank, id_, distance)
            for rank, (distance, id_) in enumerate(nearest[:k], 1)
        ]
    return rows


def test_recall_with_noise_clusters_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    clusters = np.repeat(20 * rng.normal(size=(20, 24)), 100, axis=0) + rng.normal(
        size=(2_000, 24)
    )
    points = np.vstack(
        [rng.normal(size=(3_000, 24)), clusters, np.full((2_500, 24), 0.25)]
    ).astype(np.float32)
    vectors = dict(enumerate(rng.permutation(points).tolist()))
    indexed_queries = {id_: vectors[id_] for id_ in range(0, len(vectors), 100)}
    unseen_queries = {
        -id_: [x + 0.125 for x in vectors[id_]] for id_ in range(1, len(vectors), 200)
    }

    index = build_index(table(spark, vectors.items(), VECTORS_SCHEMA), degree=16)
    actual = collect_sorted_rows(
        search(
            index,
            table(spark, (indexed_queries | unseen_queries).items(), VECTORS_SCHEMA),
            beam=64,
        )
    )
    assert index.members.count() == len(vectors) and index.node_count == 5_001
    assert index.nodes.agg(F.max(F.size("links"))).first()[0] <= 2 * 16 + 4
    for queries in (indexed_queries, unseen_queries):
        expected = {
            (row[0], row[2]) for row in brute_force_neighbours(vectors, queries, 10)
        }
        assert len(expected & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
            expected
        )
    assert all(
        math.isclose(row[3], math.dist(indexed_queries[row[0]], vectors[row[2]]))
        for row in actual
        if row[0] in indexed_queries
    )


def test_beam_widens_until_target_recall_is_reached(spark, caplog):
    vectors = dict(
        enumerate(
            np.random.default_rng(1)
            .normal(size=(3_000, 48))
            .astype(np.float32)
            .tolist()
        )
    )
    queries = {id_: vectors[id_] for id_ in range(0, len(vectors), 30)}
    expected = {
        (row[0], row[2]) for row in brute_force_neighbours(vectors, queries, 10)
    }
    index = build_index(
        table(spark, vectors.items(), VECTORS_SCHEMA), degree=8, max_passes=1
    )

    def measure_recall(**search_kwargs: float) -> float:
        actual = search(
            index,
            table(spark, queries.items(), VECTORS_SCHEMA),
            beam=12,
            probes=50,
            **search_kwargs,
        )
        return len(
            expected & set(collect_sorted_rows(actual, "query_id", "vec_id"))
        ) / len(expected)

    assert measure_recall(min_recall=0.92) >= 0.9 and "recall stays" not in caplog.text
    assert measure_recall(max_beam=12) < 0.85 and "recall stays" in caplog.text


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid = {
        0: [1.0, 0.0],
        7: [1.0, 0.0],
        5: [1.0, -0.0],
        3: [0.0, 1.0],
        2: [0.0, -1.0],
        9: [2.0**100, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid.items(), (3, valid[3]), (None, [1.0, 0.0]), *enumerate(invalid, 20)]
    vectors = with_extra_columns(
        table(spark, rows, VECTORS_SCHEMA), "node", "vector", "distance"
    )
    assert_same_rows(
        search(build_index(vectors), vectors).collect(),
        brute_force_neighbours(valid, valid, 10),
    )


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors = table(spark, rows, VECTORS_SCHEMA)
        assert search(build_index(vectors), vectors).count() == 0


def test_single_pass_indexes_large_table_without_materializing_edge_rows(
    spark, monkeypatch
):
    row_counts, original_write = [], scratch._write

    def write_spy(*args):
        written = original_write(*args)
        row_counts.append(written.count())
        return written

    monkeypatch.setattr(scratch, "_write", write_spy)
    points = np.random.default_rng(2).normal(size=(20_000, 48)).astype(np.float32)
    index = build_index(
        table(spark, enumerate(points.tolist()), VECTORS_SCHEMA), max_passes=1
    )
    hits = []
    for row in index.nodes.where("node % 100 = 0").collect():
        nearest = np.argsort(np.square(points - points[row["node"]]).sum(axis=1))[1:11]
        hits.append(np.isin(nearest, row["links"]))
    assert len(hits) == 200 and np.mean(hits) >= 0.95
    assert max(row_counts) <= len(points)


def test_batched_build_and_search_preserve_double_precision(spark, monkeypatch):
    monkeypatch.setattr(descent, "TASK_VALUES", 1 << 16)
    monkeypatch.setattr(neighbours, "_PARTY", 8)
    monkeypatch.setattr(neighbours, "_STRIDE", 16)
    points = 1e9 + np.random.default_rng(3).normal(size=(9_000, 3))
    vectors = {7 * n - 2**40: point for n, point in enumerate(points.tolist())}
    queries = dict(list(vectors.items())[::50])
    schema = "vec_id long, embedding array<double>"
    index = build_index(table(spark, vectors.items(), schema), degree=16)
    actual = search(index, table(spark, queries.items(), schema), beam=32)
    assert_same_rows(actual.collect(), brute_force_neighbours(vectors, queries, 10))
