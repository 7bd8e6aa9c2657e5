"""Validate listing requests and create auctions.

Rejection reasons are checked in order: the product is not eligible, the product is already in an Active auction,
or the dates do not fit the campaign. Price never causes a rejection; it is clamped to the product's price
bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import at, position
from lotwise.operators import catalog
from lotwise.operators.calls import get_identity_columns
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import running_sum, with_running_aggregates
from lotwise.settings import Settings
from lotwise.sources.schemas import AUCTIONS
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables

LISTING_TERM_COLUMNS = ("start_date", "expire_date", "initial_bid_price")


def with_listing_window(requests: DataFrame, settings: Settings) -> DataFrame:
    """Add ``start_date`` and replace the requested ``expire_date`` with the effective expiry."""
    return requests.withColumns(
        {
            "start_date": rules.listing_start(settings),
            "expire_date": rules.listing_expiry(settings),
        }
    )


def check_listing_dates(requests: DataFrame, settings: Settings) -> DataFrame:
    """Add ``date_refusal``: the first date rule that a request violates, or null."""
    return requests.withColumn(
        "date_refusal", rules.listing_date_rejection_reason(settings)
    )


def opening_price(
    requests: DataFrame, price_bounds: DataFrame, settings: Settings
) -> DataFrame:
    """Add the product's price bounds and ``initial_bid_price``, which are null for products not in ``price_bounds``."""
    with_bounds = skew_aware_join(
        requests,
        price_bounds.select("product_id", "floor_price", "cap_price"),
        "product_id",
        "left",
    )
    initial_bid_price = F.when(
        F.col("floor_price").isNotNull(), rules.opening_amount(settings)
    )
    return with_bounds.withColumn("initial_bid_price", initial_bid_price)


def build_listing_proposals(
    requests: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Add the columns that do not depend on other auctions: listing terms, ``product_refusal`` and ``date_refusal``."""
    price_bounds = catalog.with_price_bounds(
        catalog.get_eligible_products(tables.product, tables.inventory), settings
    )
    with_dates = with_listing_window(check_listing_dates(requests, settings), settings)
    unavailable_reason = F.when(
        F.col("floor_price").isNull(), codes.PRODUCT_UNAVAILABLE
    )
    return opening_price(with_dates, price_bounds, settings).withColumn(
        "product_refusal", unavailable_reason
    )


def filter_valid_proposals(proposals: DataFrame) -> DataFrame:
    """Return the proposals that pass the product and date checks. The product may still be already listed."""
    return proposals.where(
        F.col("product_refusal").isNull() & F.col("date_refusal").isNull()
    )


def evaluate_listing_requests(
    requests: DataFrame, auctions: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return one outcome per listing request, accepting the first valid request for each unlisted product.

    An accepted request's ``seq`` becomes the auction id, so ids need no counter and are stable across retries.
    """
    proposals = materialize(build_listing_proposals(requests, tables, settings))
    listed_products = catalog.get_products_in_auction(auctions).withColumn(
        "stored", F.lit(True)
    )
    listing_state = (
        union_by_name(
            [
                filter_valid_proposals(proposals).select(
                    "product_id", position().alias("first")
                ),
                listed_products,
            ]
        )
        .groupBy("product_id")
        .agg(F.min("first").alias("first"), F.max("stored").alias("stored"))
    )
    already_listed_reason = F.when(
        F.col("stored") | (F.col("first") < position()), codes.ALREADY_LISTED
    )
    outcome = rules.outcome(
        F.col("product_refusal"), already_listed_reason, F.col("date_refusal")
    )
    evaluated = skew_aware_join(
        proposals, listing_state, "product_id", "left"
    ).withColumns({"outcome": outcome, "auction_id": F.col("seq")})
    accepted_columns = (
        F.when(rules.is_accepted(), F.col(name)).alias(name)
        for name in ("auction_id", *LISTING_TERM_COLUMNS)
    )
    return evaluated.select(
        *get_identity_columns(requests), "outcome", *accepted_columns
    )


def to_auction_rows(listings: DataFrame) -> DataFrame:
    """Convert accepted listings to the auctions schema, with status Active and a null end date and winner."""
    null_columns = {
        name: F.lit(None).cast(AUCTIONS[name].dataType)
        for name in ("end_date", "winner_bid")
    }
    return listings.withColumns({"status": F.lit(codes.ACTIVE), **null_columns}).select(
        *AUCTIONS.names
    )


def append_auctions(auctions: DataFrame, listings: DataFrame) -> DataFrame:
    """Append the given listings to ``auctions``."""
    return union_by_name([auctions, to_auction_rows(listings)])


def build_clearance_listings(
    auctions: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Create a listing with default terms for every eligible product that is not already in auction.

    These listings have no call to derive an id from. Their ids are assigned in product order, descending from below
    both zero and the lowest stored id, so they cannot collide with the positive ids of later calls.
    """
    eligible_products = catalog.get_eligible_products(tables.product, tables.inventory)
    unlisted_products = catalog.get_unlisted_products(
        eligible_products, auctions
    ).select("product_id", "stock", rules.floor_price().alias("initial_bid_price"))
    numbered = with_running_aggregates(
        unlisted_products, ["product_id"], nth=running_sum(F.lit(1))
    )
    lowest_id = auctions.agg(F.least(F.min("auction_id"), F.lit(0))).scalar()
    return numbered.select(
        "product_id",
        (lowest_id - F.col("nth")).alias("auction_id"),
        "stock",
        at(settings.campaign_start).alias("start_date"),
        at(settings.campaign_start + rules.DEFAULT_DURATION).alias("expire_date"),
        "initial_bid_price",
    )
