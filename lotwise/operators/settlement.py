"""Auction settlement: high bids, winners, cancellation and closing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import at
from lotwise.operators.calls import get_identity_columns
from lotwise.plans.joins import skew_aware_join, union_by_name, top_n_per_group


def bid_rank() -> Column:
    """Return a sortable struct whose maximum is the leading bid: highest amount, then lowest ID."""
    return F.struct(
        "bid_amount",
        F.bitwise_not("bid_id").alias("precedence"),
        "bid_id",
        "customer_id",
    )


def filter_bids_on_active_auctions(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return the bids on Active auctions, the small subset of the history needed to evaluate new calls."""
    return skew_aware_join(
        bids,
        auctions.where(rules.has_status(codes.ACTIVE)).select("auction_id"),
        "auction_id",
        "left_semi",
    )


def high_bids(bids: DataFrame) -> DataFrame:
    """Compute each auction's ``high_bid`` and ``bid_count``."""
    return bids.groupBy("auction_id").agg(
        F.max("bid_amount").alias("high_bid"), F.count("*").alias("bid_count")
    )


def winning_bids(bids: DataFrame) -> DataFrame:
    """Return each auction's leading bid (``high_bid``, ``high_bid_id``, ``leader_id``) and ``bid_count``."""
    leading_bids = bids.groupBy("auction_id").agg(
        F.max(bid_rank()).alias("best"), F.count("*").alias("bid_count")
    )
    return leading_bids.select("auction_id", *unpack_leading_bid("best"), "bid_count")


def unpack_leading_bid(rank_column: str) -> list[Column]:
    """Unpack a :func:`bid_rank` struct into ``high_bid``, ``high_bid_id`` and ``leader_id`` columns."""
    field_aliases = {
        "bid_amount": "high_bid",
        "bid_id": "high_bid_id",
        "customer_id": "leader_id",
    }
    return [
        F.col(rank_column)[field].alias(name) for field, name in field_aliases.items()
    ]


def standings_to_bids(standings: DataFrame) -> DataFrame:
    """Convert :func:`winning_bids` output back to undated bid rows, skipping auctions with no bid."""
    return standings.where(F.col("high_bid").isNotNull()).select(
        F.col("high_bid_id").alias("bid_id"),
        F.col("leader_id").alias("customer_id"),
        "auction_id",
        F.col("high_bid").alias("bid_amount"),
    )


def get_closed_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the Closed auctions with ``winning_price`` and ``winner_id``.

    Both are null unless the auction sold, meaning that its recorded winner is one of its own bids.
    """
    winner_lookup = bids.select(
        "auction_id",
        F.col("bid_id").alias("winner_bid"),
        F.col("bid_amount").alias("winning_price"),
        F.col("customer_id").alias("winner_id"),
    )
    return auctions.where(rules.has_status(codes.CLOSED)).join(
        winner_lookup, ["auction_id", "winner_bid"], "left"
    )


def get_sold_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_closed_auctions` that have a winning price."""
    return get_closed_auctions(auctions, bids).where(F.col("winning_price").isNotNull())


def evaluate_cancel_requests(requests: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return one row per cancelled auction, plus a NOT_IN_AUCTION row for each request that cancels none.

    A product's first request cancels all its Active auctions, expired or not, so later ones are rejected. Accepted
    and rejected rows are built separately to avoid skewed tasks when a product has many requests or auctions.
    """
    first_requests = top_n_per_group(requests, ["product_id"], ["ts", "seq"], 1).drop(
        "rank"
    )
    active_auctions = auctions.where(rules.has_status(codes.ACTIVE)).select(
        "product_id", "auction_id"
    )
    accepted = skew_aware_join(
        active_auctions, first_requests, "product_id"
    ).withColumn("outcome", F.lit(codes.ACCEPTED))
    rejected = requests.join(accepted.select("seq").distinct(), "seq", "left_anti")
    outcomes = union_by_name(
        [accepted, rejected.withColumn("outcome", F.lit(codes.NOT_IN_AUCTION))]
    )
    return outcomes.select(*get_identity_columns(requests), "outcome", "auction_id")


def cancel_auctions(auctions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the accepted rows of :func:`evaluate_cancel_requests` to ``auctions``. No winner is assigned."""
    cancellations = outcomes.where(rules.is_accepted()).select(
        "auction_id", F.col("ts").alias("cancelled_at")
    )
    updates = {
        "status": F.when(F.col("cancelled_at").isNotNull(), codes.CANCELLED).otherwise(
            F.col("status")
        ),
        "end_date": F.coalesce("cancelled_at", "end_date"),
    }
    return (
        auctions.join(cancellations, "auction_id", "left")
        .withColumns(updates)
        .select(*auctions.columns)
    )


def close_expired(auctions: DataFrame, bids: DataFrame, as_of: datetime) -> DataFrame:
    """Close every Active auction that expired before ``as_of`` and assign its winner, leaving other rows unchanged.

    The end date is set to ``as_of``, not the expiry date. An auction without bids closes without a winner.
    """
    should_close = rules.has_status(codes.ACTIVE) & (F.col("expire_date") < at(as_of))
    expired_auction_bids = skew_aware_join(
        bids,
        auctions.where(should_close).select("auction_id"),
        "auction_id",
        "left_semi",
    )
    closed_values = {
        "status": F.lit(codes.CLOSED),
        "end_date": at(as_of),
        "winner_bid": F.col("high_bid_id"),
    }
    updates = {
        name: F.when(should_close, value).otherwise(F.col(name))
        for name, value in closed_values.items()
    }
    with_winner = auctions.join(
        winning_bids(expired_auction_bids), "auction_id", "left"
    )
    return with_winner.withColumns(updates).select(*auctions.columns)
