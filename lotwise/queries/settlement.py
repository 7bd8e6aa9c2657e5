"""Queries for auction settlement: winning bids, cancellation and closing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.jobs import auction
from lotwise.operators import settlement
from lotwise.queries.trials import create_scratch_store
from lotwise.sources.tables import Tables


def high_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest stored bid and the bid count for each auction."""
    return settlement.high_bids(Tables(spark, folder).bids)


def winning_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bid that would win each auction if it closed now."""
    return settlement.winning_bids(Tables(spark, folder).bids)


def cancel_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply cancel requests and return one row per cancelled auction or unmatched request.

    A cancelled auction ends at the request timestamp, keeps its bids and has no winner.
    """
    tables = Tables(spark, folder)
    outcomes = auction.cancel_auctions(
        create_scratch_store(tables, "auctions"), tables.commands, "log"
    ).drop("customer_id")
    cancellation_cols = {"status": F.lit(codes.CANCELLED), "end_date": F.col("ts")}
    return outcomes.withColumns(
        {
            name: F.when(rules.is_accepted(), value)
            for name, value in cancellation_cols.items()
        }
    ).drop("ts")


def close_expired(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2023, 11, 20)
) -> DataFrame:
    """Close every Active auction that expired before ``as_of`` and return the updated auctions table.

    The highest bid wins, with ties broken by the lowest bid ID. All other auctions are unchanged.
    """
    return auction.close_expired(
        spark, create_scratch_store(Tables(spark, folder), "auctions", "bids"), as_of
    ).auctions
