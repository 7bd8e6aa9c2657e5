"""Tests for skew-aware query plans: correctness against brute force and partition balance."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotwise.functions.timestamps import at
from lotwise.operators.bundles import find_clearance_bundles
from lotwise.plans.graphs import connected_components
from lotwise.plans.joins import skew_aware_join
from lotwise.plans.ordered import (
    SLICE_COLUMN,
    TASK_ROWS_SETTING,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from lotwise.plans.ranges import range_join, compute_range_totals
from lotwise.plans.search import SortedTable
from lotwise.queries.clearance_sql import CLEARANCE_BUNDLES
from lotwise.sources.tables import Tables, create_literal_df
from tests.building import november_datetime
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 7 and a third with a null key, nearly all with the same time value."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500 + 10
    )
    value = F.when(F.col("id") % 11 > 0, F.xxhash64("id") % 1000)
    return spark.range(30_000).withColumns(
        {"key": key, "time": F.col("id") % 1000 == 0, "value": value}
    )


def test_slices_only_hot_keys_and_bounds_slice_size(skewed, as_if_large):
    groups = OrderedGroups.measure(skewed, "key", ["time", "id"])
    slice_sizes = groups.with_slice(skewed).groupBy(*groups.partition).count().collect()
    assert max(row["count"] for row in slice_sizes) <= 30_000 / 24
    assert {row.key for row in slice_sizes if row[SLICE_COLUMN]} == {7, None}


def test_precomputed_counts_give_same_boundaries_and_avoid_scanning_unskewed_input(
    skewed, as_if_large
):
    def count_by_key_and_value(df):
        return df.groupBy("key", "value").agg(F.count("*").alias("rows"))

    expected_groups = OrderedGroups.measure(skewed, "key", ["id"])
    assert (
        OrderedGroups.measure(skewed, "key", ["id"], count_by_key_and_value(skewed))
        == expected_groups
    )
    for df in (skewed.where("key > 7"), skewed.limit(0)):
        instrumented_df, read_counter = with_read_counter(df)
        groups = OrderedGroups.measure(
            instrumented_df, "key", ["id"], count_by_key_and_value(df)
        )
        assert (groups.row_count, groups.is_sliced, read_counter.value) == (
            df.count(),
            False,
            0,
        )


def test_small_input_is_not_sliced(skewed):
    assert not OrderedGroups.measure(skewed, "key", ["id"]).is_sliced


@pytest.mark.parametrize("backward", [False, True])
def test_sliced_scan_matches_window_aggregation(skewed, as_if_large, backward):
    value = F.col("value")
    sparse_value = F.when(F.col("id") % 4999 == 0, F.col("id"))
    actual_df = OrderedGroups.measure(skewed, "key", ["time", "id"]).scan(
        skewed,
        backward,
        total=running_sum(value),
        high=running_max(value, inclusive=False),
        low=running_min(sparse_value),
    )
    window = Window.partitionBy("key").orderBy(
        *map(F.desc if backward else F.asc, ["time", "id"])
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.sum(value).over(window),
        F.max(value).over(preceding_window),
        F.min(sparse_value).over(window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_assigns_global_row_numbers_across_slices(skewed, as_if_large):
    numbered_df = with_running_aggregates(skewed, ["id"], nth=running_sum(F.lit(1)))
    assert collect_sorted_rows(numbered_df, "id", "nth") == [
        (row_id, row_id + 1) for row_id in range(30_000)
    ]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_binary_search(spark, size):
    table = SortedTable.fetch(spark.range(0, 2 * size, 2), max_rows=8)
    result_df = spark.range(-1, 17).select(
        "id", table.first_above(F.struct("id"))["id"].alias("next")
    )
    evens = range(0, 2 * size, 2)
    assert result_df.collect() == [
        (n, min((even for even in evens if even > n), default=None))
        for n in range(-1, 17)
    ]


def test_fetch_returns_none_when_table_exceeds_max_rows(spark):
    assert SortedTable.fetch(spark.range(9), max_rows=8) is None


def test_skew_aware_join_splits_hot_key_when_plain_join_does_not(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    max_by_key_df = skewed.groupBy("key").agg(F.max("value").alias("highest"))

    def collect_with_skew_flag(joined_df):
        result_df = joined_df.groupBy("key").agg(
            F.sum(F.col("highest") - F.col("value") + F.col("id"))
        )
        return (
            result_df.collect(),
            "skew=true" in result_df._jdf.queryExecution().executedPlan().toString(),
        )

    plain_rows, plain_was_split = collect_with_skew_flag(
        skewed.join(max_by_key_df, "key", "left")
    )
    rows, was_split = collect_with_skew_flag(
        skew_aware_join(skewed, max_by_key_df, "key", "left")
    )
    assert was_split and not plain_was_split
    assert_same_rows(rows, plain_rows)


@pytest.mark.parametrize(
    "task_rows",
    [4, 400, 100_000],
    ids=["all keys crowded", "one crowded", "none crowded"],
)
def test_range_join_and_totals_match_brute_force(
    spark, as_if_large, configure, task_rows
):
    configure({TASK_ROWS_SETTING: task_rows})
    rng = Random(3)

    def random_timestamp():
        return november_datetime(1) + timedelta(hours=rng.randint(0, 60))

    points = [
        (rng.choice([1, 1, 2]), random_timestamp(), point_id) for point_id in range(900)
    ]
    spans = [
        (rng.choice([1, 2, 3, None]), span_id, random_timestamp(), random_timestamp())
        for span_id in range(80)
    ]
    spans += [
        (1, 100, None, random_timestamp()),
        (1, 101, random_timestamp(), None),
        (1, 102, november_datetime(1), november_datetime(9)),
    ]
    points_df = create_literal_df(
        spark, points, "key bigint, at timestamp_ntz, point bigint"
    )
    spans_df = create_literal_df(
        spark,
        spans,
        "key bigint, span bigint, range_start timestamp_ntz, range_end timestamp_ntz",
    )
    points_by_span = {
        span: [
            (ts, point)
            for point_key, ts, point in points
            if point_key == key and start and end and start <= ts < end
        ]
        for key, span, start, end in spans
    }

    joined_df = range_join(spans_df, points_df, "key", "at", "left")
    expected_pairs = [
        (span, point)
        for span, matches in points_by_span.items()
        for _, point in matches or [(None, None)]
    ]
    assert_same_rows(collect_sorted_rows(joined_df, "span", "point"), expected_pairs)

    totals_by_time_df = points_df.groupBy("key", "at").agg(
        F.sum("point").alias("total")
    )
    totals_df = compute_range_totals(
        spans_df, totals_by_time_df, "key", "at", ["total"]
    )
    expected_totals = [
        (span, sum(point for _, point in matches), min(matches, default=[None])[0])
        for span, matches in points_by_span.items()
    ]
    assert_same_rows(
        collect_sorted_rows(totals_df, "span", "total", "first_time"), expected_totals
    )


def test_range_join_avoids_pairwise_comparison_on_hot_key(spark):
    """Comparing all pairs would take 90 billion comparisons here."""
    timestamp = at(november_datetime(1)) + F.make_dt_interval(secs=F.col("id"))
    df = spark.range(300_000).withColumn("key", F.lit(1))
    ranges_df = df.withColumns(
        {"range_start": timestamp, "range_end": timestamp + F.lit(timedelta(seconds=2))}
    )
    assert (
        range_join(
            ranges_df, df.select("key", timestamp.alias("at")), "key", "at"
        ).count()
        == 2 * 300_000 - 1
    )


@pytest.mark.parametrize("task_rows", [20, 100_000])
def test_connected_components_of_long_chain_star_and_pair(spark, configure, task_rows):
    configure({TASK_ROWS_SETTING: task_rows})
    chain = Random(1).sample(range(-1000, 1000), 2000)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(5001, 6000))]
    edges += [(7000, 7001), (7001, 7000), (8000, 8000), (9000, None)]
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    assert collect_sorted_rows(components_df, "lowest", "size") == [
        (-1000, 2000),
        (5000, 1000),
        (7000, 2),
    ]


@pytest.mark.parametrize("bulk_size", [1, 4, 20])
def test_bundles_match_sql_regardless_of_bulk_size(spark, messy, bulk_size):
    assert_matches_sql(
        find_clearance_bundles(Tables(spark, messy), bulk_size=bulk_size),
        messy,
        CLEARANCE_BUNDLES,
    )
