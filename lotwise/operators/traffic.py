"""Single-pass summaries of bid traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions.money import ratio
from lotwise.functions.timestamps import truncate_to_day
from lotwise.operators.calls import filter_by_kind
from lotwise.plans.joins import skew_aware_join, rollup_level

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def approx_distinct_bidders(
    commands: DataFrame, product: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate the number of distinct customers who tried to bid, per category and day, per category and overall.

    One HyperLogLog sketch is built per category and day, then merged for the higher rollup levels. The default
    sketch size has a standard error of 0.8%.
    """
    bid_attempts = filter_by_kind(commands, codes.BID).where(
        F.col("customer_id").isNotNull()
    )
    sketches = (
        skew_aware_join(
            bid_attempts, product.select("product_id", "category"), "product_id"
        )
        .groupBy("category", truncate_to_day("ts").alias("call_day"))
        .agg(F.hll_sketch_agg("customer_id", log2_registers).alias("sketch"))
    )
    bidder_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("bidders")
    rolled_up = sketches.rollup("category", "call_day").agg(
        rollup_level("day", "category"), bidder_count
    )
    return rolled_up.select("level", "category", "call_day", "bidders")


def approx_bid_quantiles(
    bids: DataFrame, auctions: DataFrame, product: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of the bid-to-list-price ratio per category, with rank error at most ``1 / accuracy``."""
    priced_auctions = skew_aware_join(
        auctions, product.where(F.col("list_price") > 0), "product_id"
    )
    price_ratio = ratio(F.col("bid_amount"), F.col("list_price"))
    summary = (
        skew_aware_join(bids, priced_auctions, "auction_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("bid_count"),
            F.percentile_approx(price_ratio, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summary.select("category", "bid_count", *quantile_columns)


def find_heavy_hitter_products(
    commands: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find products that receive at least ``1 / share_denominator`` of a day's bid calls, including redeliveries.

    The counts are exact: partial aggregation reduces a hot key to one row per task.
    """
    bid_attempts = filter_by_kind(commands, codes.BID).where(
        F.col("product_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = bid_attempts.groupBy(
        F.unix_date(truncate_to_day("ts")).alias("day"), "product_id"
    ).agg(F.count("*").alias("requests"))
    daily_totals = counts.groupBy("day").agg(F.sum("requests").alias("day_requests"))
    heavy_hitters = skew_aware_join(counts, daily_totals, "day").where(
        F.col("requests") * share_denominator >= F.col("day_requests")
    )
    return heavy_hitters.select(
        F.date_from_unix_date("day").alias("call_day"),
        "product_id",
        "requests",
        "day_requests",
    )
