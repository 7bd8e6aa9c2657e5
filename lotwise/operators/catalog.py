"""Product eligibility and price bounds for auctions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import money
from lotwise.settings import Settings

# The inventory location that holds the clearance stock.
CLEARANCE_LOCATION = 6


def is_on_sale() -> Column:
    """Return whether a product has neither a sell-end nor a discontinued date. Even a future date excludes it."""
    return F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull()


def filter_products_on_sale(product: DataFrame) -> DataFrame:
    """Return the products that are still on sale."""
    return product.where(is_on_sale())


def compute_stock_on_hand(
    inventory: DataFrame, location_code: int = CLEARANCE_LOCATION
) -> DataFrame:
    """Sum each product's ``stock`` at one location, including duplicate rows and negative quantities."""
    location_inventory = inventory.where(F.col("location_code") == location_code)
    return location_inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("stock")
    )


def get_eligible_products(
    product: DataFrame, inventory: DataFrame, location_code: int = CLEARANCE_LOCATION
) -> DataFrame:
    """Return the products on sale that have clearance stock, with their ``stock``."""
    in_stock = compute_stock_on_hand(inventory, location_code).where(F.col("stock") > 0)
    return filter_products_on_sale(product).join(in_stock, "product_id")


def get_products_in_auction(auctions: DataFrame) -> DataFrame:
    """Return the ids of products that have an Active auction, even if it has expired."""
    return (
        auctions.where(rules.has_status(codes.ACTIVE)).select("product_id").distinct()
    )


def get_unlisted_products(product: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return the products with no Active auction. Closed and Cancelled auctions do not block relisting."""
    return product.join(get_products_in_auction(auctions), "product_id", "left_anti")


def with_price_bounds(product: DataFrame, settings: Settings) -> DataFrame:
    """Add each product's ``floor_price`` and ``cap_price``."""
    return product.withColumns(
        {"floor_price": rules.floor_price(), "cap_price": rules.cap_price(settings)}
    )


def get_price_caps(product: DataFrame, settings: Settings) -> DataFrame:
    """Return a lookup table of ``product_id`` and ``cap_price`` for joins."""
    return product.select("product_id", rules.cap_price(settings).alias("cap_price"))


def build_price_sheet(product: DataFrame, settings: Settings) -> DataFrame:
    """Return each on-sale product's price bounds, margin at the floor and whether one increment fits within the cap."""
    return with_price_bounds(filter_products_on_sale(product), settings).select(
        "product_id",
        "floor_price",
        "cap_price",
        money(F.col("floor_price") - F.col("standard_cost")).alias("margin_at_floor"),
        (
            F.col("floor_price") + F.lit(settings.min_increase) <= F.col("cap_price")
        ).alias("can_raise"),
    )
