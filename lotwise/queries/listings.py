"""Queries that run the listing job, or its individual steps, on the add requests in the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise import codes
from lotwise.functions import rules
from lotwise.jobs import auction
from lotwise.operators import calls, catalog, listings
from lotwise.queries.trials import create_scratch_store
from lotwise.sources.tables import Tables


def add_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate add requests, derive their dates and prices, and store the accepted ones as Active auctions.

    Returns one row per request with its ``outcome``. Accepted requests also include the new auction's ID, dates
    and opening price. Other command types are ignored, so a product can be listed at most once.
    """
    tables = Tables(spark, folder)
    path = create_scratch_store(tables, "auctions", "threshold")
    return auction.add_listings(path, tables.commands, tables, "log").drop(
        "ts", "customer_id"
    )


def list_clearance_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Launch the campaign by listing every eligible product without an Active auction, using default terms.

    Each new auction opens at the product's floor price at the campaign start and runs for a week.
    """
    tables = Tables(spark, folder)
    return auction.list_clearance_stock(
        create_scratch_store(tables, "auctions", "threshold"), tables
    )


def listing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the auction start and expiry dates for each add request."""
    tables = Tables(spark, folder)
    requests_with_dates = listings.with_listing_window(
        calls.requests(tables.commands, codes.ADD), tables.settings()
    )
    return requests_with_dates.select("seq", "product_id", "start_date", "expire_date")


def check_listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first date rule that each add request violates, or null if its dates are valid."""
    tables = Tables(spark, folder)
    checked_requests = listings.check_listing_dates(
        calls.requests(tables.commands, codes.ADD), tables.settings()
    )
    return checked_requests.select("seq", "product_id", "date_refusal")


def opening_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the opening price for each add request, or null if the product is unknown."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    price_bounds = catalog.with_price_bounds(tables.product, settings)
    priced_requests = listings.opening_price(
        calls.requests(tables.commands, codes.ADD), price_bounds, settings
    )
    return priced_requests.select("seq", "product_id", "amount", "initial_bid_price")


def append_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the auctions table with the accepted add requests appended."""
    tables = Tables(spark, folder)
    requests = calls.requests(tables.commands, codes.ADD)
    evaluated_requests = listings.evaluate_listing_requests(
        requests, tables.auctions, tables, tables.settings()
    )
    return listings.append_auctions(
        tables.auctions, evaluated_requests.where(rules.is_accepted())
    )
