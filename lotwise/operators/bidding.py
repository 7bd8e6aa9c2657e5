"""Validate bids against the stored auctions.

Checks run in order: the customer, whether an auction is accepting bids at that time, then the amount. A bid
without an amount is automatic: it offers the opening price, or one increment above the high bid.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import money
from lotwise.operators import calls, catalog
from lotwise.operators.ladder import compute_running_high_bids
from lotwise.operators.listings import LISTING_TERM_COLUMNS
from lotwise.operators.settlement import (
    filter_bids_on_active_auctions,
    high_bids,
    winning_bids,
)
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import skew_aware_join, top_n_per_group
from lotwise.plans.ordered import OrderedGroups
from lotwise.settings import Settings
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables


def active_auctions(
    auctions: DataFrame,
    bids: DataFrame,
    product: DataFrame,
    settings: Settings,
    summarize_bids: Callable[[DataFrame], DataFrame] = high_bids,
) -> DataFrame:
    """Return Active auctions with the output of ``summarize_bids`` and ``cap_price`` (null for unknown products)."""
    bid_summary = summarize_bids(filter_bids_on_active_auctions(bids, auctions))
    active = auctions.where(rules.has_status(codes.ACTIVE)).join(
        bid_summary, "auction_id", "left"
    )
    return skew_aware_join(
        active, catalog.get_price_caps(product, settings), "product_id", "left"
    )


def resolve_active_auction(requests: DataFrame, auctions: DataFrame) -> DataFrame:
    """Join each request to its product's Active auction, using the highest auction id if there are several."""
    active = auctions.where(rules.has_status(codes.ACTIVE))
    latest_auctions = top_n_per_group(active, ["product_id"], [F.desc("auction_id")], 1)
    return skew_aware_join(
        requests,
        latest_auctions.drop("rank", "status", "end_date", "winner_bid"),
        "product_id",
        "left",
    )


def check_bidders(requests: DataFrame, customer_account: DataFrame) -> DataFrame:
    """Add ``known_customer``: false if the request's customer is null or has no account."""
    accounts = customer_account.select(
        "customer_id", F.lit(True).alias("known_customer")
    )
    joined = skew_aware_join(requests, accounts, "customer_id", "left")
    return joined.withColumn("known_customer", F.col("known_customer").isNotNull())


def check_bid_window(resolved_requests: DataFrame, settings: Settings) -> DataFrame:
    """Add ``window_refusal``: null if the auction is accepting bids at the request's ``ts``."""
    return resolved_requests.withColumn(
        "window_refusal", rules.bid_window_rejection_reason(settings)
    )


def check_bid_amount(resolved_requests: DataFrame, settings: Settings) -> DataFrame:
    """Add ``amount_refusal``: null if an auction exists and the amount is valid for ``high_bid`` and ``cap_price``."""
    no_auction_reason = F.when(F.col("auction_id").isNull(), codes.AUCTION_UNAVAILABLE)
    return resolved_requests.withColumn(
        "amount_refusal",
        F.coalesce(no_auction_reason, rules.bid_amount_rejection_reason(settings)),
    )


def next_bid_amount(auctions: DataFrame, settings: Settings) -> DataFrame:
    """Add ``next_bid``, the amount of an automatic bid. ``auctions`` must have a ``high_bid`` column."""
    return auctions.withColumn("next_bid", money(rules.least_amount(settings)))


def validate_bid_requests(
    requests: DataFrame,
    active: DataFrame,
    customer_account: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Join requests to :func:`active_auctions` and add ``refusal`` from the customer and bid window checks."""
    resolved_requests = resolve_active_auction(
        check_bidders(requests, customer_account), active
    )
    rejection_reason = F.coalesce(
        rules.bidder_rejection_reason(), "window_refusal"
    ).alias("refusal")
    auction_columns = ("auction_id", *LISTING_TERM_COLUMNS, "high_bid", "cap_price")
    return check_bid_window(resolved_requests, settings).select(
        *requests.columns, *auction_columns, rejection_reason
    )


def prescreen_bids(
    requests: DataFrame,
    auctions: DataFrame,
    bids: DataFrame,
    tables: Tables,
    settings: Settings,
) -> DataFrame:
    """Evaluate each request independently against the stored state and add its minimum bid, ``least_amount``."""
    active = active_auctions(auctions, bids, tables.product, settings)
    validated = check_bid_amount(
        validate_bid_requests(requests, active, tables.customer_account, settings),
        settings,
    )
    return validated.select(
        "seq",
        "auction_id",
        money(rules.least_amount(settings)).alias("least_amount"),
        rules.outcome(F.col("refusal"), F.col("amount_refusal")).alias("outcome"),
    )


def evaluate_bids(
    commands: DataFrame,
    auctions: DataFrame,
    bids: DataFrame,
    tables: Tables,
    settings: Settings,
) -> DataFrame:
    """Return one outcome per bid call, evaluated in order so that each accepted bid becomes the new high bid."""
    requests = calls.filter_by_kind(commands, codes.BID).select(
        "seq", "ts", *calls.ARGUMENTS_BY_KIND[codes.BID]
    )
    # Materializing gives the auctions a known size, so if they are small the join avoids shuffling the log.
    active, groups = run_concurrently(
        tables.spark,
        lambda: materialize(active_auctions(auctions, bids, tables.product, settings)),
        lambda: OrderedGroups.measure(requests, "product_id", ["ts", "seq"]),
    )
    validated = validate_bid_requests(
        groups.thin_copies(requests), active, tables.customer_account, settings
    )
    sliced = groups.with_slice(validated.drop("start_date", "expire_date"))
    with_high_bids = compute_running_high_bids(
        sliced, F.col("refusal").isNull(), groups, settings
    )
    evaluated = check_bid_amount(with_high_bids, settings).withColumn(
        "outcome", rules.outcome(F.col("refusal"), F.col("amount_refusal"))
    )
    return evaluated.select(
        "seq",
        "ts",
        "product_id",
        "customer_id",
        "outcome",
        F.when(rules.is_accepted(), F.col("auction_id")).alias("auction_id"),
        F.when(rules.is_accepted(), money(rules.offered_amount(settings))).alias(
            "bid_amount"
        ),
    )


def accepted_bids(outcomes: DataFrame) -> DataFrame:
    """Return the accepted rows of :func:`evaluate_bids` in the bids table schema, using ``seq`` as the bid id."""
    return outcomes.where(rules.is_accepted()).select(
        F.col("seq").alias("bid_id"),
        "customer_id",
        "auction_id",
        "bid_amount",
        F.col("ts").alias("bid_date"),
    )


def append_bids(bids: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Append the accepted bids in ``outcomes`` to ``bids``."""
    return bids.unionByName(accepted_bids(outcomes))


def build_auction_board(
    auctions: DataFrame, bids: DataFrame, product: DataFrame, settings: Settings
) -> DataFrame:
    """Return each Active auction with its leader, its next automatic bid and whether that bid exceeds the cap."""
    board = next_bid_amount(
        active_auctions(auctions, bids, product, settings, winning_bids), settings
    )
    return board.select(
        "auction_id",
        "product_id",
        F.coalesce("bid_count", F.lit(0)).alias("bid_count"),
        "high_bid",
        "leader_id",
        "next_bid",
        "cap_price",
        F.coalesce(F.col("next_bid") > F.col("cap_price"), F.lit(False)).alias(
            "at_limit"
        ),
    )


def compare_settings_impact(
    auctions: DataFrame,
    bids: DataFrame,
    product: DataFrame,
    old_settings: Settings,
    new_settings: Settings,
) -> DataFrame:
    """Report whether each Active auction of a known product can accept a bid under the old and new settings."""
    bid_summary = high_bids(filter_bids_on_active_auctions(bids, auctions))
    active = auctions.where(rules.has_status(codes.ACTIVE)).join(
        bid_summary, "auction_id", "left"
    )
    return skew_aware_join(
        active, product.select("product_id", "list_price"), "product_id"
    ).select(
        "auction_id",
        money(rules.least_amount(new_settings)).alias("new_next_bid"),
        rules.cap_price(new_settings).alias("new_cap"),
        (rules.least_amount(old_settings) <= rules.cap_price(old_settings)).alias(
            "biddable_before"
        ),
        (rules.least_amount(new_settings) <= rules.cap_price(new_settings)).alias(
            "biddable_after"
        ),
    )
