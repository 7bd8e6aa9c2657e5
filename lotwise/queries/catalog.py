"""Product catalog queries: auction eligibility and price bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise import settings
from lotwise.operators import catalog
from lotwise.sources.tables import Tables


def products_on_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that have neither a sell-end date nor a discontinued date."""
    return catalog.filter_products_on_sale(Tables(spark, folder).product)


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's total stock at the clearance location."""
    return catalog.compute_stock_on_hand(Tables(spark, folder).inventory)


def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products eligible for auction: still on sale and in stock at the clearance location.

    Products with a zero list price or an Active auction are not filtered out here.
    """
    tables = Tables(spark, folder)
    eligible = catalog.get_eligible_products(tables.product, tables.inventory)
    return eligible.select("product_id", "list_price", "make_flag")


def unlisted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that have no Active auction."""
    tables = Tables(spark, folder)
    return catalog.get_unlisted_products(tables.product, tables.auctions)


def price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's minimum opening price and price cap."""
    tables = Tables(spark, folder)
    bounds = catalog.with_price_bounds(tables.product, tables.settings())
    return bounds.select("product_id", "floor_price", "cap_price")


def price_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Return each on-sale product's price bounds, floor-price margin, and whether one increment fits within the cap."""
    tables = Tables(spark, folder)
    return catalog.build_price_sheet(tables.product, tables.settings())


def with_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return all auctions with the global threshold settings added as columns."""
    tables = Tables(spark, folder)
    return settings.with_threshold_settings(tables.auctions, tables.settings())
