"""Queries that summarise bid traffic in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import traffic
from lotwise.sources.tables import Tables


def approx_distinct_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers attempting to bid, per category and day, per category and overall."""
    tables = Tables(spark, folder)
    return traffic.approx_distinct_bidders(tables.commands, tables.product)


def approx_bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate bid-to-list-price ratio quantiles per category, to help set opening prices and the price cap."""
    tables = Tables(spark, folder)
    return traffic.approx_bid_quantiles(tables.bids, tables.auctions, tables.product)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for at least 0.5% of a day's bid requests."""
    return traffic.find_heavy_hitter_products(Tables(spark, folder).commands)
