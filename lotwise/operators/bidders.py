"""Bidder analytics: lead changes, statements, bidding behavior and demand by location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import total
from lotwise.functions.timestamps import truncate_to_day
from lotwise.operators import sales
from lotwise.operators.history import filter_customers_without_bids
from lotwise.operators.settlement import (
    bid_rank,
    filter_bids_on_active_auctions,
    unpack_leading_bid,
    get_sold_auctions,
    winning_bids,
)
from lotwise.plans.joins import skew_aware_join, top_n_per_group
from lotwise.plans.ordered import OrderedGroups, running_max, running_min
from lotwise.sources.tables import Tables

# The period before an auction's expiry in which a bid counts as last-minute.
LAST_MINUTE_WINDOW = timedelta(minutes=5)
# Address types that can be used for billing, in order of preference.
BILLING_ADDRESS_TYPES = ("invoice", "office", "home", "delivery")


def order_bids_by_auction(bids: DataFrame) -> OrderedGroups:
    """Group bids by auction, ordered by bid date and id."""
    return OrderedGroups.measure(bids, "auction_id", ["bid_date", "bid_id"])


def outbid_notices(bids: DataFrame) -> DataFrame:
    """Return one row per bid that outbids another customer, with the time that customer took the lead.

    A bid takes the lead only if it is strictly higher than all earlier bids. A leader raising their own bid
    produces no notice and does not reset ``led_since``.
    """
    groups = order_bids_by_auction(bids)
    # The minimum sort key is the leading bid: highest amount, with ties going to the earliest bid.
    sort_key = F.struct(
        (-F.col("bid_amount")).alias("negated"), "bid_date", "bid_id", "customer_id"
    )
    with_previous_lead = groups.scan(bids, lead=running_min(sort_key, inclusive=False))
    old_amount = -F.col("lead.negated")
    outbids_leader = (F.col("bid_amount") > old_amount) & (
        F.col("customer_id") != F.col("lead.customer_id")
    )
    lead_changes = with_previous_lead.where(F.col("lead").isNull() | outbids_leader)
    with_led_since = groups.scan(
        lead_changes, led_since=running_max(F.col("bid_date"), inclusive=False)
    )
    return with_led_since.where(F.col("lead").isNotNull()).select(
        "bid_id",
        "auction_id",
        F.col("customer_id").alias("new_leader_id"),
        F.col("bid_amount").alias("new_amount"),
        F.col("bid_date").alias("outbid_at"),
        F.col("lead.customer_id").alias("outbid_customer_id"),
        old_amount.alias("old_amount"),
        "led_since",
    )


def daily_high_bids(bids: DataFrame) -> DataFrame:
    """Return each auction's end-of-day high bid and leader for every day from its first bid to its last.

    Days without bids are forward-filled. Bids are pre-aggregated by day, so each window partition holds at most
    one row per day regardless of bid volume.
    """
    daily_bids = bids.groupBy(
        "auction_id", truncate_to_day("bid_date").alias("day")
    ).agg(F.count("*").alias("bids"), F.max(bid_rank()).alias("best"))
    auction_window = Window.partitionBy("auction_id").orderBy("day")
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(auction_window), 1), "day")
    running_highs = daily_bids.withColumns(
        {"best": F.max("best").over(auction_window), "until": fill_until}
    )
    filled_days = running_highs.select(
        "*", F.explode(F.sequence("day", "until")).alias("bid_day")
    )
    bid_count = (
        F.when(F.col("bid_day") == F.col("day"), F.col("bids"))
        .otherwise(0)
        .alias("bid_count")
    )
    return filled_days.select(
        "auction_id", "bid_day", bid_count, *unpack_leading_bid("best")
    ).drop("high_bid_id")


def customer_statements(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Summarize each bidder's won, leading and cancelled auctions, with the amounts due and at stake.

    A bid is due if it is the recorded winner of its Closed auction, and at stake if it leads an Active one.
    """
    leading_bids = winning_bids(filter_bids_on_active_auctions(bids, auctions)).select(
        "auction_id", "high_bid_id"
    )
    customer_auctions = (
        skew_aware_join(
            bids, auctions.join(leading_bids, "auction_id", "left"), "auction_id"
        )
        .groupBy("customer_id", "auction_id")
        .agg(
            F.max(F.when(rules.is_winning_bid(), F.col("bid_amount"))).alias("due"),
            F.max(
                F.when(F.col("bid_id") == F.col("high_bid_id"), F.col("bid_amount"))
            ).alias("at_stake"),
            F.bool_or(rules.has_status(codes.CANCELLED)).alias("cancelled"),
        )
    )
    return customer_auctions.groupBy("customer_id").agg(
        F.count("*").alias("auctions_joined"),
        F.count("due").alias("auctions_won"),
        total("due").alias("amount_due"),
        F.count("at_stake").alias("auctions_leading"),
        total("at_stake").alias("amount_at_stake"),
        F.count_if("cancelled").alias("auctions_cancelled"),
    )


def winner_invoices(auctions: DataFrame, bids: DataFrame, tables: Tables) -> DataFrame:
    """Return one invoice line per sold auction, with the winner, amount due and billing address.

    The payer is the account's store if it has one, and otherwise its person. The payer's address is chosen by
    ``BILLING_ADDRESS_TYPES`` order, with ties going to the lowest id. Winners without a billing address are kept
    with null address columns, so that no sale is silently dropped from billing.
    """
    type_priority = F.array_position(
        F.lit(list(BILLING_ADDRESS_TYPES)), F.col("address_type")
    )
    candidate_addresses = skew_aware_join(
        tables.entity_address.where(type_priority > 0), tables.address, "address_id"
    )
    billing_addresses = top_n_per_group(
        candidate_addresses, ["business_entity_id"], [type_priority, "address_id"], 1
    )
    payers = tables.customer_account.select(
        "customer_id", sales.payer_entity_id().alias("business_entity_id")
    )
    invoice_lines = get_sold_auctions(auctions, bids).withColumnRenamed(
        "winner_id", "customer_id"
    )
    with_payer = skew_aware_join(invoice_lines, payers, "customer_id", "left")
    return skew_aware_join(
        with_payer, billing_addresses, "business_entity_id", "left"
    ).select(
        "auction_id",
        "product_id",
        "customer_id",
        F.col("end_date").alias("sold_at"),
        F.col("winning_price").alias("amount_due"),
        "address_id",
        "address_line",
        "postal_code",
        "city",
    )


def last_minute_bidding(
    bids: DataFrame, auctions: DataFrame, window: timedelta = LAST_MINUTE_WINDOW
) -> DataFrame:
    """Return entry and win counts for customers who entered at least one Closed auction at the last minute.

    An entry is a customer's first bid in an auction. It is late if it falls within ``window`` before the
    expiry, inclusive of both bounds.
    """
    expiry = F.col("expire_date")
    entries = (
        skew_aware_join(
            bids, auctions.where(rules.has_status(codes.CLOSED)), "auction_id"
        )
        .groupBy("customer_id", "auction_id", "expire_date")
        .agg(
            F.min("bid_date").between(expiry - F.lit(window), expiry).alias("late"),
            F.bool_or(rules.is_winning_bid()).alias("won"),
        )
    )
    is_late, is_winner = F.col("late"), F.col("won")
    customer_stats = entries.groupBy("customer_id").agg(
        F.count("*").alias("entries"),
        F.count_if(is_late).alias("late_entries"),
        F.count_if(is_late & is_winner).alias("late_wins"),
        F.count_if(~is_late & is_winner).alias("other_wins"),
    )
    return customer_stats.where(F.col("late_entries") > 0)


def bidder_retention(bids: DataFrame) -> DataFrame:
    """Compute weekly bidder retention, with cohorts defined by the week of the first bid.

    Weeks start on Monday. Window partitions hold one row per week, regardless of how often a customer bids.
    """
    active_weeks = bids.select(
        "customer_id", F.trunc(truncate_to_day("bid_date"), "week").alias("week")
    ).distinct()
    active_weeks = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        active_weeks.groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("bidders"))
        .withColumn(
            "cohort_size", F.max("bidders").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("bidders") / F.col("cohort_size"))
    )


def buyers_without_bids(bids: DataFrame, tables: Tables) -> DataFrame:
    """Return customers with a recent order who have never bid, with their spend, for targeting invitations."""
    orders = sales.filter_recent_orders(tables.order_header)
    buyers = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        total("sub_total").alias("spend"),
        F.max("order_date").alias("last_order"),
    )
    accounts = tables.customer_account.select(
        "customer_id", F.col("person_id").isNotNull().alias("is_individual")
    )
    return filter_customers_without_bids(accounts.join(buyers, "customer_id"), bids)


def bidder_demand_by_city(
    bids: DataFrame,
    auctions: DataFrame,
    tables: Tables,
    country: str = sales.HOME_COUNTRY,
) -> DataFrame:
    """Aggregate bidders, bids and auction spend by city. A bidder counts once in each city they have an address in."""
    won_amount = F.when(rules.is_winning_bid(), F.col("bid_amount"))
    customer_totals = (
        skew_aware_join(bids, auctions, "auction_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("bid_count"),
            F.count(won_amount).alias("win_count"),
            total(won_amount).alias("won_amount"),
        )
        .withColumn("bidders", F.lit(1))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("bidders", "bid_count", "win_count", "won_amount")
    ]
    person_totals = (
        sales.with_buyer(customer_totals, tables.customer_account, "person_id")
        .groupBy("business_entity_id")
        .agg(*sum_exprs)
    )
    return (
        sales.count_non_null_city_links(tables, country)
        .join(person_totals, "business_entity_id")
        .groupBy("city")
        .agg(*sum_exprs)
    )
