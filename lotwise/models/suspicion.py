"""Score bidders for shill bidding or bot activity. A high score warrants review but is not proof of abuse."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions.timestamps import truncate_to_hour, position
from lotwise.operators import calls
from lotwise.operators.bidding import check_bidders, resolve_active_auction
from lotwise.operators.networks import with_previous_bidder
from lotwise.plans.joins import skew_aware_join, union_by_name

# The maximum score that each signal can produce on its own.
SIGNAL_WEIGHTS = {
    "rapid_share": 0.9,
    "linked_share": 0.9,
    "self_outbid_share": 0.6,
    "refused_share": 0.4,
}
# This many bid requests in one clock minute is considered too fast for a human.
RAPID_REQUEST_THRESHOLD = 5
# Added to the denominator of each share, so that customers with few bids do not score highly.
SMOOTHING_PSEUDOCOUNT = 10


def extract_bid_attempts(
    commands: DataFrame, auctions: DataFrame, customer_account: DataFrame
) -> DataFrame:
    """Return each bid request that has a customer id, with its target ``auction_id`` (null if it must be rejected).

    This does not require replaying the campaign. A request must be rejected if its customer has no account, or if it
    is outside the dates of its product's stored Active auction and there is no earlier request to list the product.
    Listings created in the log count as one auction per product, identified by the ``seq`` of the first request.
    """
    first_adds = (
        calls.filter_by_kind(commands, codes.ADD)
        .groupBy("product_id")
        .agg(F.min(position()).alias("first_add"))
    )
    attempts = calls.requests(commands, codes.BID).where(
        F.col("customer_id").isNotNull()
    )
    attempts = check_bidders(
        skew_aware_join(attempts, first_adds, "product_id", "left"), customer_account
    )
    stored_auction_id = F.when(
        F.col("ts").between(F.col("start_date"), F.col("expire_date")),
        F.col("auction_id"),
    )
    target_auction_id = F.coalesce(
        stored_auction_id,
        F.when(F.col("first_add") < position(), F.col("first_add.seq")),
    )
    return resolve_active_auction(attempts, auctions).select(
        "seq",
        "ts",
        "customer_id",
        F.when(F.col("known_customer"), target_auction_id).alias("auction_id"),
    )


def score_suspicious_bidders(
    attempts: DataFrame, bids: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return four signals, a ``score`` in [0, 1) and the top signal (``main_sign``) per customer who bid or tried to.

    The signals are the shares of requests that came in bursts or were rejected, and of bids that directly followed
    a bid by the same customer or a linked account. They are combined as independent probabilities (noisy-OR), so one
    strong signal is enough for a high score. ``attempts`` is the output of :func:`extract_bid_attempts`; its requests
    count as bids unless they must be rejected. ``accounts`` is the output of ``linked_accounts``.
    """
    attempted_bids = attempts.where(F.col("auction_id").isNotNull()).withColumnsRenamed(
        {"seq": "bid_id", "ts": "bid_date"}
    )
    bids = union_by_name([bids, attempted_bids])

    def smoothed_share(signal_col: str, total_col: str) -> Column:
        return (F.col(signal_col) / (F.col(total_col) + SMOOTHING_PSEUDOCOUNT)).alias(
            f"{signal_col}_share"
        )

    counts = (
        _compute_request_signals(attempts)
        .join(_compute_bid_signals(bids, accounts), "customer_id", "full")
        .fillna(0)
    )
    signals = counts.select(
        "customer_id",
        "bid_calls",
        "bid_count",
        smoothed_share("rapid", "bid_calls"),
        smoothed_share("linked", "bid_count"),
        smoothed_share("self_outbid", "bid_count"),
        smoothed_share("refused", "bid_calls"),
    )
    weighted_signals = {
        name: F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items()
    }
    score = 1 - reduce(mul, (1 - value for value in weighted_signals.values()))
    signal_structs = (
        F.struct(value.alias("part"), F.lit(name).alias("sign"))
        for name, value in weighted_signals.items()
    )
    return signals.withColumns(
        {
            "score": score,
            "main_sign": F.when(score > 0, F.greatest(*signal_structs)["sign"]),
        }
    )


def _compute_request_signals(attempts: DataFrame) -> DataFrame:
    """Count each customer's total (``bid_calls``), rejected (``refused``) and burst (``rapid``) bid requests."""
    counts_per_minute = attempts.groupBy(
        "customer_id", truncate_to_hour("ts"), F.minute("ts")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("auction_id").isNull()).alias("refused"),
    )
    return counts_per_minute.groupBy("customer_id").agg(
        F.sum("calls").alias("bid_calls"),
        F.sum("refused").alias("refused"),
        F.sum(F.when(F.col("calls") >= RAPID_REQUEST_THRESHOLD, F.col("calls"))).alias(
            "rapid"
        ),
    )


def _compute_bid_signals(bids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each customer's bids, and those that directly followed their own bid or a linked account's.

    Links are down-weighted in large groups, which more likely indicate a shared forwarding address than one owner.
    """
    pair_counts = (
        with_previous_bidder(bids).groupBy("customer_id", "previous_id").count()
    )
    linked = accounts.where(F.col("group_size") > 1)
    previous = linked.select(
        F.col("customer_id").alias("previous_id"),
        F.col("group_id").alias("previous_group"),
    )
    follows_self = F.col("customer_id") == F.col("previous_id")
    follows_linked_account = ~follows_self & (
        F.col("group_id") == F.col("previous_group")
    )
    return (
        skew_aware_join(
            skew_aware_join(pair_counts, linked, "customer_id", "left"),
            previous,
            "previous_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("bid_count"),
            F.sum(F.when(follows_self, F.col("count"))).alias("self_outbid"),
            F.sum(
                F.when(follows_linked_account, F.col("count") / F.log2("group_size"))
            ).alias("linked"),
        )
    )
