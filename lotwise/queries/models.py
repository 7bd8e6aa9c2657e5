"""Queries that train models on past auctions. Where present, ``learn_before`` sets the train/holdout cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.models import pricing, recommendations, segments, suspicion
from lotwise.operators.networks import linked_accounts
from lotwise.plans.concurrency import run_concurrently
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables

# Default holdout cutoffs: auctions and bids on or after these dates are excluded from training.
AUCTION_HOLDOUT = datetime(2023, 10, 15)
BID_HOLDOUT = datetime(2023, 11, 1)


def predict_auction_sale(
    spark: SparkSession, folder: str, learn_before: datetime = AUCTION_HOLDOUT
) -> DataFrame:
    """Return the predicted sale probability and actual outcome for each Closed auction in the holdout set."""
    tables = Tables(spark, folder)
    return pricing.predict_auction_sale(tables.auctions, tables.product, learn_before)


def predict_winning_price(
    spark: SparkSession, folder: str, learn_before: datetime = AUCTION_HOLDOUT
) -> DataFrame:
    """Return the predicted and actual winning price for each sold auction in the holdout set."""
    tables = Tables(spark, folder)
    return pricing.predict_winning_price(
        tables.auctions, tables.bids, tables.product, learn_before
    )


def opening_price_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the opening price and duration that maximize expected margin for each eligible product."""
    tables = Tables(spark, folder)
    scored_options = pricing.score_listing_options(
        tables.auctions, tables.bids, tables, tables.settings()
    )
    return pricing.recommend_opening_prices(scored_options)


def bidder_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bidders into up to five segments by bidding volume, breadth and timing."""
    tables = Tables(spark, folder)
    return segments.segment_bidders(tables.bids, tables.auctions)


def recommend_auctions(
    spark: SparkSession, folder: str, learn_before: datetime = BID_HOLDOUT
) -> DataFrame:
    """Recommend five currently listed products to each past bidder, based on category affinity and popularity."""
    tables = Tables(spark, folder)
    return recommendations.recommend_auctions(
        tables.bids, tables.auctions, tables.product, learn_before
    )


def suspicious_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Score bidders for shill or bot activity using stored bids and bid requests, for manual review."""
    tables = Tables(spark, folder)
    bid_attempts, account_links = run_concurrently(
        spark,
        lambda: materialize(
            suspicion.extract_bid_attempts(
                tables.commands, tables.auctions, tables.customer_account
            )
        ),
        lambda: materialize(
            linked_accounts(tables.customer_account, tables.entity_address)
        ),
    )
    return suspicion.score_suspicious_bidders(bid_attempts, tables.bids, account_links)
