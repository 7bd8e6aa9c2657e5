"""Bidding queries: the end-to-end job, its individual bid validations, and the current auction state."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotwise import codes
from lotwise.jobs import auction
from lotwise.operators import bidding, calls
from lotwise.queries.trials import create_scratch_store
from lotwise.sources.tables import Tables


def place_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Validate bid commands in order against the stored auctions and persist the accepted bids.

    Returns one row per command with its ``outcome``. An accepted command also includes its auction and amount,
    and raises the minimum bid for later commands. A rejected command has no effect.
    """
    tables = Tables(spark, folder)
    return auction.place_bids(
        create_scratch_store(tables), tables.commands, tables, "log"
    ).drop("ts")


def append_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bids table with the accepted bid commands appended."""
    tables = Tables(spark, folder)
    outcomes = bidding.evaluate_bids(
        tables.commands, tables.auctions, tables.bids, tables, tables.settings()
    )
    return bidding.append_bids(tables.bids, outcomes)


def prescreen_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each bid command against the stored state only, returning its outcome and minimum required amount.

    Commands are evaluated independently and nothing is persisted, so bidders can get feedback before a batch runs.
    """
    tables = Tables(spark, folder)
    requests = calls.requests(tables.commands, codes.BID)
    return bidding.prescreen_bids(
        requests, tables.auctions, tables.bids, tables, tables.settings()
    )


def check_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each bid command comes from a customer with an account."""
    tables = Tables(spark, folder)
    checked_bids = bidding.check_bidders(
        calls.requests(tables.commands, codes.BID), tables.customer_account
    )
    return checked_bids.select("seq", "customer_id", "known_customer")


def resolve_active_auction(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each bid command with the id and terms of its product's Active auction, if any."""
    tables = Tables(spark, folder)
    return bidding.resolve_active_auction(
        calls.requests(tables.commands, codes.BID), tables.auctions
    )


def check_bid_window(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each bid command targets an auction open at its timestamp; ``window_refusal`` is null if so."""
    checked_bids = bidding.check_bid_window(
        resolve_active_auction(spark, folder), Tables(spark, folder).settings()
    )
    return checked_bids.select("seq", "auction_id", "window_refusal")


def check_bid_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Check each bid amount against the stored high bid and price cap; ``amount_refusal`` is null only if valid."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    active_auctions = bidding.active_auctions(
        tables.auctions, tables.bids, tables.product, settings
    )
    resolved_bids = bidding.resolve_active_auction(
        calls.requests(tables.commands, codes.BID), active_auctions
    )
    return bidding.check_bid_amount(resolved_bids, settings).select(
        "seq", "auction_id", "amount_refusal"
    )


def next_bid_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next automatic bid amount for each Active auction."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    active_auctions = bidding.active_auctions(
        tables.auctions, tables.bids, tables.product, settings
    )
    return bidding.next_bid_amount(active_auctions, settings).select(
        "auction_id", "next_bid"
    )


def auction_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Active auction with its high bid, leader and next automatic bid amount."""
    tables = Tables(spark, folder)
    return bidding.build_auction_board(
        tables.auctions, tables.bids, tables.product, tables.settings()
    )


def change_settings(
    spark: SparkSession,
    folder: str,
    min_increase: Decimal = Decimal("1.00"),
    max_price_ratio: float = 0.8,
) -> DataFrame:
    """Update the minimum bid increment and price cap, and report which Active auctions can still accept a bid."""
    tables = Tables(spark, folder)
    new_state = auction.change_settings(
        spark, create_scratch_store(tables, "threshold"), min_increase, max_price_ratio
    )
    return bidding.compare_settings_impact(
        tables.auctions,
        tables.bids,
        tables.product,
        tables.settings(),
        new_state.settings(),
    )
