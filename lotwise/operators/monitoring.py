"""Campaign monitoring reports: rejections, revenue, outcome diffs, lost bids, version history and unmet demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import total
from lotwise.functions.timestamps import truncate_to_day
from lotwise.operators import calls, catalog
from lotwise.operators.campaign import CampaignResult
from lotwise.operators.settlement import high_bids
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import OrderedGroups, running_max, running_min, running_sum
from lotwise.settings import Settings
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables


def rejections(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Return rejected calls with their outcome code, a readable ``reason`` and the ``job`` column if present."""
    job_columns = ["job"] if "job" in outcomes.columns else []
    return outcomes.where(~rules.is_accepted()).select(
        "seq",
        *job_columns,
        "ts",
        "kind",
        "product_id",
        "customer_id",
        "outcome",
        rules.reason(settings).alias("reason"),
    )


def count_outcomes_by_day(outcomes: DataFrame) -> DataFrame:
    """Count calls by day, kind and outcome, with each outcome's ``share`` of the total for that day and kind."""
    counts = outcomes.groupBy(
        truncate_to_day("ts").alias("call_day"), "kind", "outcome"
    ).agg(
        F.count("*").alias("call_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    daily_kind_total = F.sum("call_count").over(Window.partitionBy("call_day", "kind"))
    return counts.withColumn("share", F.col("call_count") / daily_kind_total)


def summarize_campaign_results(
    campaign: CampaignResult, product: DataFrame
) -> DataFrame:
    """Aggregate the auctions closed or cancelled during the campaign by end date.

    ``revenue`` is the sum of winning bids. ``margin`` subtracts standard cost and excludes unknown products.
    """
    is_closed = rules.has_status(codes.CLOSED)
    sale_price = F.when(is_closed, F.col("high_bid"))
    ended_auctions = campaign.standings().where(~rules.has_status(codes.ACTIVE))
    return (
        skew_aware_join(
            ended_auctions,
            product.select("product_id", "standard_cost"),
            "product_id",
            "left",
        )
        .groupBy(truncate_to_day("end_date").alias("end_day"))
        .agg(
            F.count_if(~is_closed).alias("cancelled"),
            F.count_if(is_closed).alias("closed"),
            F.count(sale_price).alias("sold"),
            total(sale_price).alias("revenue"),
            total(sale_price - F.col("standard_cost")).alias("margin"),
        )
    )


def diff_outcomes(**runs: DataFrame) -> DataFrame:
    """Return the calls whose outcome or final amount differs between two named runs over the same log.

    Each run contributes ``NAME_outcome`` and ``NAME_amount`` columns, both null for calls it did not evaluate.
    """
    left_name, right_name = runs

    def select_prefixed(run_name: str) -> DataFrame:
        result = runs[run_name].select("seq", "kind", "outcome", "final_amount")
        return result.withColumnsRenamed(
            {"outcome": f"{run_name}_outcome", "final_amount": f"{run_name}_amount"}
        )

    same_outcome = F.col(f"{left_name}_outcome").eqNullSafe(
        F.col(f"{right_name}_outcome")
    )
    same_amount = F.col(f"{left_name}_amount").eqNullSafe(F.col(f"{right_name}_amount"))
    return (
        select_prefixed(left_name)
        .join(select_prefixed(right_name), ["seq", "kind"], "full")
        .where(~(same_outcome & same_amount))
    )


def find_lost_first_bids(campaign: CampaignResult) -> DataFrame:
    """Find auctions that had valid explicit bids ignored and still have no bid at the end of the log.

    An explicit bid is lost if it satisfied the opening price and the cap but arrived before any automatic bid.
    These auctions would have sold with ``accept_explicit_first_bid`` enabled.
    """
    without_prior_bids = campaign.lifetimes.where(F.col("high_bid").isNull())
    auction_terms = without_prior_bids.select(
        "auction_id", "product_id", "final_status", "cap_price"
    )
    bid_attempts = (
        calls.filter_by_kind(campaign.outcomes, codes.BID)
        .where(F.col("outcome").isin(codes.ACCEPTED, codes.FIRST_BID_IGNORED))
        .select(
            F.col("met_auction_id").alias("auction_id"),
            "customer_id",
            "amount",
            "outcome",
        )
    )
    within_cap = F.col("cap_price").isNull() | (F.col("amount") <= F.col("cap_price"))
    return (
        skew_aware_join(bid_attempts, auction_terms, "auction_id")
        .where(rules.is_accepted() | within_cap)
        .groupBy("auction_id", "product_id", "final_status")
        .agg(
            F.bool_or(rules.is_accepted()).alias("got_a_bid"),
            F.count("*").alias("lost_offers"),
            F.count_distinct(F.when(~rules.is_accepted(), F.col("customer_id"))).alias(
                "customer_count"
            ),
            F.max("amount").alias("best_offer"),
        )
        .where(~F.col("got_a_bid"))
        .drop("got_a_bid")
    )


def auction_versions(campaign: CampaignResult) -> DataFrame:
    """Build the SCD Type 2 history of each auction, with each version valid from one change until the next.

    Version 0 is the auction as stored or first listed. Each accepted bid, cancellation or close adds a version.
    """
    initial_state = campaign.stored_auctions.join(
        high_bids(campaign.stored_bids), "auction_id", "left"
    )
    initial_state = initial_state.select(
        "auction_id", "status", F.col("high_bid").alias("bid_amount")
    )
    events = materialize(
        union_by_name([campaign.changes().drop("product_id", "kind"), initial_state])
    )
    groups = OrderedGroups.measure(events, "auction_id", ["ts", "seq"])
    numbered = groups.scan(
        events, nth=running_sum(F.lit(1)), high_bid=running_max(F.col("bid_amount"))
    )
    with_valid_to = groups.scan(
        numbered, backward=True, valid_to=running_min(F.col("ts"), inclusive=False)
    )
    return with_valid_to.select(
        "auction_id",
        (F.col("nth") - 1).alias("version"),
        "seq",
        F.col("ts").alias("valid_from"),
        "valid_to",
        "status",
        "high_bid",
    )


def find_blocked_relistings(
    campaign: CampaignResult, commands: DataFrame, settings: Settings
) -> DataFrame:
    """Find expired auctions that blocked listing requests only because they had not been closed yet.

    A request counts only if it would have been accepted right after a close: its dates are valid and the product had
    no other unexpired Active auction. ``freed_at`` is when the auction was closed or cancelled, or null if it is
    still Active. A large result means that closes should run more often.
    """
    valid_requests = calls.requests(commands, codes.ADD).where(
        rules.listing_date_rejection_reason(settings).isNull()
    )
    rejected = campaign.outcomes.where(F.col("outcome") == codes.ALREADY_LISTED).join(
        valid_requests, "seq", "left_semi"
    )
    # Only stored auctions, which all share one listing position, can be Active concurrently for a product.
    listing_keys = ["product_id", "listed"]
    last_expiry = campaign.lifetimes.groupBy(*listing_keys).agg(
        F.max("expire_date").alias("all_expired")
    )
    freed_at = F.when(F.col("final_status") != codes.ACTIVE, F.col("ended.ts"))
    auctions = campaign.lifetimes.join(last_expiry, listing_keys).withColumn(
        "freed_at", freed_at
    )
    return (
        skew_aware_join(
            rejected.select(F.col("met_auction_id").alias("auction_id"), "ts"),
            auctions,
            "auction_id",
        )
        .where(F.col("ts") > F.col("all_expired"))
        .groupBy("auction_id", "product_id", "expire_date", "freed_at")
        .agg(
            F.count("*").alias("blocked_requests"),
            F.min("ts").alias("first_blocked_at"),
        )
    )


def build_bid_ledger(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return each bid with its product and an ``is_winner`` flag."""
    is_winner = rules.is_winning_bid().alias("is_winner")
    return skew_aware_join(bids, auctions, "auction_id").select(
        "bid_id",
        "auction_id",
        "product_id",
        "customer_id",
        "bid_amount",
        "bid_date",
        is_winner,
    )


def with_bid_totals(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Add each auction's ``bid_count`` and ``high_bid``."""
    joined = auctions.join(high_bids(bids), "auction_id", "left")
    return joined.select(
        *auctions.columns,
        F.coalesce("bid_count", F.lit(0)).alias("bid_count"),
        "high_bid",
    )


def find_unmet_demand(
    commands: DataFrame, auctions: DataFrame, tables: Tables
) -> DataFrame:
    """Find products with bid attempts but no listing attempts, and flag whether they are ``listable``.

    Only known customers and products count. A product is excluded if it has any add call, even a rejected one,
    or a stored Active auction.
    """
    offered_products = union_by_name(
        [
            catalog.get_products_in_auction(auctions),
            calls.filter_by_kind(commands, codes.ADD).select("product_id"),
        ]
    )
    unlisted_products = (
        tables.product.join(offered_products.distinct(), "product_id", "left_anti")
        .join(catalog.compute_stock_on_hand(tables.inventory), "product_id", "left")
        .select(
            "product_id",
            (catalog.is_on_sale() & (F.coalesce("stock", F.lit(0)) > 0)).alias(
                "listable"
            ),
        )
    )
    bid_attempts = skew_aware_join(
        calls.filter_by_kind(commands, codes.BID), unlisted_products, "product_id"
    )
    return (
        skew_aware_join(
            bid_attempts, tables.customer_account, "customer_id", "left_semi"
        )
        .select("seq", "ts", "product_id", "customer_id", "listable")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("ts").alias("first_attempt"),
            F.max("ts").alias("last_attempt"),
            F.max("listable").alias("listable"),
        )
    )
