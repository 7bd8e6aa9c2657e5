"""Queries that run a streaming job over an input table to completion and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.queries.campaign import OUTCOME_COLUMNS
from lotwise.queries.trials import create_scratch_store
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import init_state, read_state
from lotwise.sources.tables import Tables
from lotwise.streaming.base import StreamJob
from lotwise.streaming.ordered import BidderSessions, ListingResponse, LiveAuction
from lotwise.streaming.totals import CityMargin, HighBids
from lotwise.streaming.windows import BidBursts, BidTraffic


def stream_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Stream commands into an empty auction store and return one outcome per on-time command.

    Commands are buffered until no earlier event can arrive, then applied in ``(ts, seq)`` order. Commands that
    arrive more than ten minutes late are dropped.
    """
    tables = Tables(spark, folder)
    path = create_scratch_store(tables, "threshold")
    init_state(spark, path)
    return (
        LiveAuction(tables, tables.path("commands"), path)
        .finish()
        .select(*OUTCOME_COLUMNS)
    )


def stream_auction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the command stream to the existing auction state and return the final auctions table."""
    tables = Tables(spark, folder)
    path = create_scratch_store(tables)
    LiveAuction(tables, tables.path("commands"), path).finish()
    return read_state(spark, path).auctions


def stream_high_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Track the highest bid and leading bidder of each Active auction from the bid stream."""
    return _run_stream_job(HighBids, spark, folder, "bids")


def stream_city_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate margin by US city and year from the order line stream."""
    return _run_stream_job(CityMargin, spark, folder, "order_detail")


def stream_bid_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and automatic bid request counts and the maximum explicit amount per hour and product category."""
    return _run_stream_job(BidTraffic, spark, folder, "commands")


def stream_bid_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for customers who submit ten or more bids in a two-minute window."""
    return _run_stream_job(BidBursts, spark, folder, "commands")


def stream_bidder_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's bid and history requests, splitting on inactivity gaps of over 30 minutes."""
    return _run_stream_job(BidderSessions, spark, folder, "commands")


def stream_listing_response(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise bid activity in the first six hours after each listing request."""
    return _run_stream_job(ListingResponse, spark, folder, "commands")


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, folder: str, feed: str
) -> DataFrame:
    tables = Tables(spark, folder)
    return job(
        tables, tables.path(feed), create_scratch_folder(spark, "stream")
    ).finish()
