"""Queries that process the history requests in the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise import codes
from lotwise.operators import calls, history
from lotwise.queries.trials import dry_run_campaign
from lotwise.sources.tables import Tables


def bid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bids that match each history request.

    Each request produces one LISTED row per bid in its time range, one EMPTY row if no bids match, or one
    NEVER_BID row if the customer has no bids at all. A request can be restricted to Active auctions.
    """
    tables = Tables(spark, folder)
    return history.bid_history(
        calls.requests(tables.commands, codes.HISTORY), tables.bids, tables.auctions
    )


def bid_history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time bid history for each history request in the campaign.

    The result includes bids accepted before the request and uses each auction's status as of the request time.
    """
    tables = Tables(spark, folder)
    requests = calls.requests(tables.commands, codes.HISTORY)
    return history.bid_history_as_of(requests, dry_run_campaign(tables))


def customers_without_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return history requests from customers who have never bid."""
    tables = Tables(spark, folder)
    requests = calls.requests(tables.commands, codes.HISTORY)
    return history.filter_customers_without_bids(requests, tables.bids).select(
        "seq", "customer_id"
    )
