"""Streaming counts of bid calls over event-time windows. Each window is emitted once, after it closes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import from_instant, to_instant
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.sources.snapshots import Snapshot
from lotwise.streaming.base import CallStreamJob, is_end_of_feed


def get_on_time_bids(calls: DataFrame, key: str) -> DataFrame:
    """Return deduplicated, on-time bid calls with ``key``, ``amount`` and a watermarked ``time`` column.

    Windows need a watermark on ``ts``, but a single client with a fast clock would advance it past all other
    clients' calls. Spark uses the minimum of a query's watermarks, so a second watermark on arrival time caps
    it. That branch exists only to advance its watermark; its rows are dropped right after the union.
    """
    # Add a second: Spark treats a row exactly at the watermark as late, but a call at the allowed delay is on time.
    delay = (
        f"{(rules.ALLOWED_DELAY + timedelta(seconds=1)).total_seconds():.0f} seconds"
    )
    on_time_calls = calls.where(
        ((F.col("kind") == codes.BID) | is_end_of_feed()) & ~rules.is_late()
    )
    bids = on_time_calls.select(
        to_instant(F.col("ts")).alias("time"), "seq", key, "amount"
    )
    arrivals = calls.select(to_instant(F.col("received_at")).alias("time"))
    combined = union_by_name(
        [bids.withWatermark("time", delay), arrivals.withWatermark("time", delay)]
    )
    # observe() also blocks predicate pushdown, which would drop rows before they advance their watermark.
    observed = combined.observe("feed", F.max("time").alias("latest"))
    # Unlike streaming dropDuplicates, groupBy uses partial aggregation to collapse duplicates before the shuffle.
    return (
        observed.where(F.col("seq").isNotNull())
        .groupBy(*bids.columns)
        .count()
        .drop("count")
    )


class BidTraffic(CallStreamJob):
    """Writes bid call counts per clock hour and product category to the ``bid_traffic`` table.

    Calls for unknown products are counted under a null category.
    """

    result_table = "bid_traffic"
    joined_tables = ("product",)

    def stream(self) -> DataFrame:
        # Pre-aggregate so that the category join sees one row per product and hour, even for hot keys.
        return (
            get_on_time_bids(self.read_calls(), "product_id")
            .groupBy(F.window("time", "1 hour"), "product_id")
            .agg(
                F.count("*").alias("calls"),
                F.count("amount").alias("stated"),
                F.max("amount").alias("amount"),
            )
        )

    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        hourly_traffic = (
            skew_aware_join(
                batch_df,
                self.tables.product.select("product_id", "category"),
                "product_id",
                "left",
            )
            .groupBy(
                from_instant(F.col("window.start")).alias("hour_start"), "category"
            )
            .agg(
                F.sum("calls").alias("requests"),
                F.sum(F.col("calls") - F.col("stated")).alias("automatic_requests"),
                F.max("amount").alias("max_amount"),
            )
        )
        return snapshot.append({self.result_table: hourly_traffic})


@dataclass(frozen=True)
class BidBursts(CallStreamJob):
    """Writes alerts to the ``bid_bursts`` table for customers whose bid rate suggests automation.

    Emits one alert per customer and sliding window containing at least ``alert_at`` of their bid calls.
    """

    window: str = "2 minutes"
    slide: str = "1 minute"
    alert_at: int = 10

    result_table = "bid_bursts"

    def stream(self) -> DataFrame:
        counts = (
            get_on_time_bids(self.read_calls(), "customer_id")
            .groupBy("customer_id", F.window("time", self.window, self.slide))
            .agg(
                F.count("customer_id").alias("requests"),
                F.count_if(F.col("amount").isNull()).alias("automatic_requests"),
                F.min("time").alias("first"),
                F.max("time").alias("last"),
            )
        )
        return counts.where(F.col("requests") >= self.alert_at).select(
            "customer_id",
            from_instant(F.col("window.start")).alias("window_start"),
            "requests",
            "automatic_requests",
            from_instant(F.col("first")).alias("first_ts"),
            from_instant(F.col("last")).alias("last_ts"),
        )

    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        return snapshot.append({self.result_table: batch_df})
