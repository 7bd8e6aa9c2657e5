"""Test that hot keys do not cause quadratic fan-out or partition skew."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators import bidding, bundles, history, ladder
from lotwise.plans.fanout import spread_join
from lotwise.plans.ordered import SLICE_COLUMN, TASK_ROWS_SETTING
from lotwise.queries.history import bid_history_as_of
from lotwise.settings import Settings
from tests.building import auction, bid, call, november_datetime, product, stock
from tests.comparing import collect_sorted_rows


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a module's function and records its return values."""

    def spy_on(module, name: str) -> list:
        results, original_func = [], getattr(module, name)

        def wrapper(*args, **kwargs):
            results.append(original_func(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


def test_exit_table_size_is_bounded_for_one_cent_increments(
    tables_of, configure, watch
):
    configure({TASK_ROWS_SETTING: 100})
    bid_commands = [
        call(100 + n, november_datetime(14), "bid", 1, Decimal(100 + n) / 100)
        for n in range(1, 20_001)
    ]
    tables = tables_of(
        auctions=[auction(1, 1, "1")],
        bids=[bid(1, 1, 1)],
        customer_account=[{"customer_id": 1}],
        commands=bid_commands,
    )
    exit_tables = watch(ladder, "_exit_tables")
    evaluated_df = bidding.evaluate_bids(
        tables.commands, tables.auctions, tables.bids, tables, Settings()
    )
    assert collect_sorted_rows(evaluated_df.where("outcome = 'ACCEPTED'"), "seq") == [
        (100 + n,) for n in range(5, 20_001, 5)
    ]
    rows_per_slice = [
        row["count"] for row in exit_tables[0].groupBy(SLICE_COLUMN).count().collect()
    ]
    assert len(rows_per_slice) > 16 and max(rows_per_slice) <= 6


def test_history_range_join_excludes_bids_on_ended_auctions(spark, tables_of, watch):
    filters = {
        "customer_id": 1,
        "start_time": november_datetime(1),
        "end_time": november_datetime(30),
        "active": True,
    }
    requests = [
        call(
            1_000 + n,
            november_datetime(14) + timedelta(seconds=n),
            "history",
            **filters,
        )
        for n in range(300)
    ]
    tables = tables_of(
        auctions=[auction(1, 1)],
        bids=[bid(n, 1, 60) for n in range(2, 302)],
        commands=[*requests, call(5_000, november_datetime(14, 0, 0, 2), "cancel", 1)],
    )
    joined_dfs = watch(history, "range_join")
    history_df = bid_history_as_of(spark, tables.folder)
    assert collect_sorted_rows(history_df.groupBy("outcome").count()) == [
        ("EMPTY", 297),
        ("LISTED", 3 * 300),
    ]
    assert joined_dfs[0].count() == 3 * 300


def test_history_rematerializes_bids_only_for_hot_keys(spark, tables_of, watch):
    def build_requests(customer_id: int, count: int) -> list[dict]:
        filters = {
            "customer_id": customer_id,
            "start_time": november_datetime(1),
            "end_time": november_datetime(30),
            "active": True,
        }
        timestamps = (
            november_datetime(14) + timedelta(seconds=n) for n in range(count)
        )
        return [
            call(1_000 * customer_id + n, ts, "history", **filters)
            for n, ts in enumerate(timestamps)
        ]

    tables = tables_of(
        auctions=[auction(1, 1)],
        bids=[
            bid(n, 1, 60) | {"customer_id": 1 if n < 152 else 2} for n in range(2, 952)
        ],
        commands=[
            *build_requests(1, 150),
            *build_requests(2, 7),
            call(5_000, november_datetime(14, 0, 0, 2), "cancel", 1),
        ],
    )
    materialized_dfs = watch(history, "materialize")
    counts_df = (
        bid_history_as_of(spark, tables.folder)
        .groupBy("customer_id", "outcome")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1, "EMPTY", 147),
        (1, "LISTED", 3 * 150),
        (2, "EMPTY", 4),
        (2, "LISTED", 3 * 800),
    ]
    assert sum(df.count() for df in materialized_dfs) == (150 + 150) + 3 * (150 + 800)


def test_identical_bulk_orders_do_not_cause_join_explosion(tables_of, watch):
    tables = tables_of(
        product=[product(n) for n in range(300)],
        inventory=[stock(n) for n in range(300)],
        order_header=[
            {"sales_order_id": order_id, "status": 5} for order_id in range(83)
        ],
        order_detail=[
            {"sales_order_id": order_id, "product_id": n}
            for order_id in range(83)
            for n in range(300)
        ],
    )
    joined_dfs = watch(bundles, "spread_join")
    partners = {n: [other for other in range(4) if other != n][:3] for n in range(300)}
    expected = [
        (n, rank, other, 83, 1.0)
        for n, partner_ids in partners.items()
        for rank, other in enumerate(partner_ids, 1)
    ]
    assert collect_sorted_rows(bundles.find_clearance_bundles(tables)) == expected
    assert joined_dfs[0].count() == 83


def test_spread_join_distributes_hot_key_across_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: 400})
    join_key = F.when(F.col("id") < 300, 0).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(400).select(join_key, F.col("id").alias(name))
        for name in ("a", "b")
    )
    joined_df = spread_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 300 * 300 / 4
