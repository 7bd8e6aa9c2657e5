"""Queries on bidder activity and relationships between bidders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import bidders, networks
from lotwise.sources.tables import Tables


def outbid_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row each time a customer lost the lead in an auction, including when their lead began."""
    return bidders.outbid_notices(Tables(spark, folder).bids)


def daily_high_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each auction's end-of-day high bid and leader, forward-filling days without bids."""
    return bidders.daily_high_bids(Tables(spark, folder).bids)


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each bidder's won, leading and cancelled auctions, with the amounts due and at stake."""
    tables = Tables(spark, folder)
    return bidders.customer_statements(tables.bids, tables.auctions)


def winner_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one invoice line per sold auction with the winner, amount due and billing address, if any."""
    tables = Tables(spark, folder)
    return bidders.winner_invoices(tables.auctions, tables.bids, tables)


def last_minute_bidding(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose first bid in an auction came in its last five minutes, with their win counts."""
    tables = Tables(spark, folder)
    return bidders.last_minute_bidding(tables.bids, tables.auctions)


def bidder_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly bidder retention, with cohorts defined by the week of the first bid."""
    return bidders.bidder_retention(Tables(spark, folder).bids)


def buyers_without_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent buyers who have never bid, with their spend, as the audience for campaign invitations."""
    tables = Tables(spark, folder)
    return bidders.buyers_without_bids(tables.bids, tables)


def bidder_demand_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bidders, bids and auction spend by US city, as an additional input to store site selection."""
    tables = Tables(spark, folder)
    return bidders.bidder_demand_by_city(tables.bids, tables.auctions, tables)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts by shared person, store or address to identify households and multi-account bidders."""
    tables = Tables(spark, folder)
    return networks.linked_accounts(tables.customer_account, tables.entity_address)


def bidder_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rings of customers who repeatedly bid directly after one another across auctions."""
    return networks.bidder_rings(Tables(spark, folder).bids)


def bidder_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Score bidders with PageRank, so that beating strong bidders counts more than winning unopposed."""
    tables = Tables(spark, folder)
    return networks.compute_bidder_strength(tables.bids, tables.auctions)
