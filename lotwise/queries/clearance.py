"""Queries that measure stock clearance through auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reports
from lotwise.operators import bundles, clearance
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.tables import Tables


def slow_moving_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose clearance stock exceeds one year of demand, with the cost of the excess."""
    return clearance.find_slow_moving_stock(Tables(spark, folder))


def stock_after_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Deduct auction sales from clearance stock and flag products with more units committed than in stock."""
    tables = Tables(spark, folder)
    return reports.settle_stock(
        tables.inventory,
        tables.auctions,
        tables.bids,
        create_scratch_folder(spark, "reports"),
    )


def runner_up_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each product's remaining units to its highest losing bidders at their bid prices."""
    tables = Tables(spark, folder)
    return clearance.runner_up_offers(tables.inventory, tables.auctions, tables.bids)


def clearance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sell-through, revenue, margin and markdown by category and make flag, with subtotals."""
    tables = Tables(spark, folder)
    return clearance.build_clearance_rollup(
        tables.auctions, tables.bids, tables.product
    )


def auction_vs_retail_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each winning price with the product's mean retail price in the 90 days before the auction."""
    tables = Tables(spark, folder)
    return clearance.auction_vs_retail_price(tables.auctions, tables.bids, tables)


def relisting_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of listings needed to sell each unit and the change in opening price across them."""
    return clearance.relisting_runs(Tables(spark, folder).auctions)


def open_auctions_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count open auctions by hour, for staffing and capacity planning."""
    return clearance.open_auctions_by_hour(Tables(spark, folder).auctions)


def clearance_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three products most frequently ordered together with each eligible product."""
    return bundles.find_clearance_bundles(Tables(spark, folder))
