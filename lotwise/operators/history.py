"""Customer bid history queries.

Every request produces output: one LISTED row per bid in its date range, one EMPTY row if none match, or one
NEVER_BID row if the customer has no bids on any date. The range is inclusive at both ends.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import (
    TICK,
    log_start_position,
    position,
    log_position,
)
from lotwise.operators.calls import IDENTITY_COLUMNS, create_single_call_log
from lotwise.operators.campaign import CampaignResult
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import OrderedGroups, running_sum
from lotwise.plans.ranges import find_hot_keys, count_rows_per_key, range_join
from lotwise.sources.scratch import materialize

_BID_COLUMNS = ("bid_id", "auction_id", "product_id", "bid_amount", "bid_date")
_ANSWER_COLUMNS = ("seq", "customer_id", "outcome", *_BID_COLUMNS)


def filter_customers_without_bids(requests: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the requests whose customer is null or has no bids on any date."""
    return skew_aware_join(
        requests, bids.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def bid_history(
    requests: DataFrame,
    bids: DataFrame,
    auctions: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the bid history for each request from the stored tables.

    If ``active`` is true, only bids on Active auctions are returned; false or null matches every status. A bid
    whose auction is missing is never listed, but still counts as the customer having bid. Pass ``key_counts`` to
    reuse an already materialized :func:`count_rows_per_key` result for the requests and bids by customer.
    """
    candidate_bids = skew_aware_join(bids, auctions, "auction_id").select(
        "customer_id",
        *_BID_COLUMNS,
        _explode_join_buckets(rules.has_status(codes.ACTIVE)),
    )
    if key_counts is None:
        key_counts = count_rows_per_key(requests, bids, "customer_id")
    customers_with_bids = key_counts.select("customer_id", F.lit(True).alias("has_bid"))
    ranges = skew_aware_join(
        _to_request_ranges(requests), customers_with_bids, "customer_id", "left"
    )
    matches = range_join(
        ranges,
        candidate_bids,
        "customer_id",
        "bid_date",
        "left",
        also_on=["active"],
        sizes=key_counts,
    )
    return matches.withColumn("outcome", _history_outcome(F.col("has_bid"))).select(
        *_ANSWER_COLUMNS
    )


def get_customer_history(
    bids: DataFrame,
    auctions: DataFrame,
    customer_id: int,
    start: datetime,
    end: datetime,
    active: bool = True,
) -> DataFrame:
    """Run :func:`bid_history` for a single request. The customer filter is pushed down to the file scan."""
    request = create_single_call_log(
        bids.sparkSession,
        codes.HISTORY,
        0,
        end,
        customer_id=customer_id,
        start_time=start,
        end_time=end,
        active=active,
    )
    return bid_history(
        request, bids.where(F.col("customer_id") == customer_id), auctions
    ).drop("seq")


def bid_history_as_of(requests: DataFrame, campaign: CampaignResult) -> DataFrame:
    """Return the point-in-time bid history for each request, as of its position in the campaign log.

    State is not rebuilt per request. Instead, the request's position is compared with the positions at which each
    bid was placed and its auction ``ended``. The campaign outcomes are read only once.
    """
    bids = _union_bids(campaign.stored_bids, materialize(campaign.new_bids()))
    visible_bids = materialize(_get_visible_bids(requests, bids, campaign))
    unmatched_requests = requests.join(
        visible_bids.select("seq").distinct(), "seq", "left_anti"
    )
    results = union_by_name([visible_bids, _with_has_bid(unmatched_requests, bids)])
    return results.withColumn("outcome", _history_outcome(F.col("has_bid"))).select(
        *_ANSWER_COLUMNS
    )


def filter_customers_without_bids_as_of(
    requests: DataFrame, campaign: CampaignResult
) -> DataFrame:
    """Return the requests whose customer had no stored or accepted bid as of the request's log position."""
    bids = _union_bids(campaign.stored_bids, campaign.new_bids())
    return _with_has_bid(requests, bids).where(~F.col("has_bid")).drop("has_bid")


def to_rejection_outcomes(requests: DataFrame) -> DataFrame:
    """Convert requests from customers without bids to NEVER_BID outcome rows."""
    return requests.select(
        *IDENTITY_COLUMNS,
        F.lit(codes.HISTORY).alias("kind"),
        F.lit(codes.NEVER_BID).alias("outcome"),
    )


def _union_bids(stored: DataFrame, new: DataFrame) -> DataFrame:
    return union_by_name(
        [
            stored.withColumn("is_new", F.lit(False)),
            new.withColumn("is_new", F.lit(True)),
        ]
    )


def _bid_position() -> Column:
    """Return a bid's log position, derived from its other columns so that it does not need to be shuffled."""
    return F.when(
        F.col("is_new"), log_position(F.col("bid_date"), F.col("bid_id"))
    ).otherwise(log_start_position())


def _with_has_bid(requests: DataFrame, bids: DataFrame) -> DataFrame:
    first_bids = bids.groupBy("customer_id").agg(
        F.min(_bid_position()).alias("first_placed")
    )
    has_bid = (F.col("first_placed") < position()).eqNullSafe(True)
    return (
        skew_aware_join(requests, first_bids, "customer_id", "left")
        .withColumn("has_bid", has_bid)
        .drop("first_placed")
    )


def _get_visible_bids(
    requests: DataFrame, bids: DataFrame, campaign: CampaignResult
) -> DataFrame:
    ended_before_log = campaign.stored_auctions.where(~rules.has_status(codes.ACTIVE))
    auctions = union_by_name([ended_before_log, campaign.lifetimes]).select(
        "auction_id", "product_id", "ended"
    )
    candidate_bids = skew_aware_join(bids, auctions, "auction_id").select(
        "customer_id", *_BID_COLUMNS, "is_new", "ended"
    )
    key_counts = count_rows_per_key(requests, bids, "customer_id")
    ranges, candidate_bids = _with_join_buckets(
        _to_request_ranges(requests),
        candidate_bids,
        find_hot_keys(key_counts, "customer_id"),
    )

    # A new bid's date is the time it was placed, so the range for new bids can be capped at the request timestamp.
    capped_range_end = F.when(
        F.col("is_new") & (F.col("ts") < F.col("range_end")), F.col("ts") + F.lit(TICK)
    )
    ranges = ranges.withColumn("is_new", F.explode(F.lit([False, True])))
    ranges = ranges.withColumn("range_end", F.coalesce(capped_range_end, "range_end"))
    matches = range_join(
        ranges,
        candidate_bids,
        "customer_id",
        "bid_date",
        also_on=["audience", "is_new"],
        sizes=key_counts,
    )
    is_visible = (_bid_position() < position()) & (
        ~F.col("active") | (position() < F.col("ended"))
    )
    return matches.where(is_visible).select("seq", "customer_id", *_BID_COLUMNS)


def _with_join_buckets(
    ranges: DataFrame, bids: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Add the ``audience`` join bucket to both sides. Bucket 0 serves all but active-only requests of ``hot_keys``.

    Other customers have few requests or few bids, so filtering their pairs is cheaper than sorting and replicating bids.
    """
    default_bucket = F.lit(0).cast("long")
    if hot_keys is None:
        return ranges.withColumn("audience", default_bucket), bids.withColumn(
            "audience", default_bucket
        )
    active_ranges = ranges.where("active")
    active_bids = bids.where(F.col("ended").isNotNull())
    hot_sides = [
        skew_aware_join(side, hot_keys, "customer_id", "left_semi")
        for side in (active_ranges, active_bids)
    ]
    bucketed_ranges, bucketed_bids = _assign_active_buckets(*hot_sides)
    other_ranges = union_by_name(
        [
            ranges.where(~F.col("active")),
            skew_aware_join(active_ranges, hot_keys, "customer_id", "left_anti"),
        ]
    )
    return (
        union_by_name(
            [other_ranges.withColumn("audience", default_bucket), bucketed_ranges]
        ),
        union_by_name([bids.withColumn("audience", default_bucket), bucketed_bids]),
    )


def _assign_active_buckets(
    ranges: DataFrame, bids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign an active-only request and a bid one shared ``audience`` bucket if the request precedes the auction's end.

    Each customer's requests are numbered in log order, so a bid is active for the first n of them. As in a Fenwick
    tree, that prefix decomposes into one interval per set bit of n, identified by its upper bound. A request falls in
    at most one interval per bit, so both sides grow by a logarithmic factor and no request is paired with an auction
    that had already ended.
    """
    request_events = ranges.select(
        "customer_id", "ts", "seq", F.struct("*").alias("range")
    )
    end_events = bids.select(
        "customer_id", "ended.*", "bid_id", F.struct("*").alias("bid")
    )
    timeline = materialize(union_by_name([request_events, end_events]))
    groups = OrderedGroups.measure(timeline, "customer_id", ["ts", "seq", "bid_id"])
    request_count = running_sum(F.col("range").isNotNull().cast("long"))
    numbered = groups.scan(timeline, nth=request_count)
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(F.col("last"))) - 1)

    def clear_low_bits(value: Column, num_bits: Column) -> Column:
        return F.call_function(
            "shiftleft", F.call_function("shiftright", value, num_bits), num_bits
        )

    def explode_buckets(df: DataFrame, struct_name: str, buckets: Column) -> DataFrame:
        valid_buckets = F.filter(
            F.array_distinct(buckets), lambda bucket: bucket.between(1, F.col("last"))
        )
        return df.where(F.col(struct_name).isNotNull()).select(
            f"{struct_name}.*", F.explode(valid_buckets).alias("audience")
        )

    request_number = F.col("nth")
    with_total = groups.scan(numbered, backward=True, ahead=request_count).withColumn(
        "last", request_number + F.col("ahead") - 1
    )
    return (
        explode_buckets(
            with_total,
            "range",
            F.transform(
                bit_positions, lambda bit: -clear_low_bits(-request_number, bit)
            ),
        ),
        explode_buckets(
            numbered.withColumn("last", request_number),
            "bid",
            F.transform(bit_positions, lambda bit: clear_low_bits(request_number, bit)),
        ),
    )


def _to_request_ranges(requests: DataFrame) -> DataFrame:
    return requests.select(
        "seq",
        "ts",
        "customer_id",
        F.coalesce("active", F.lit(False)).alias("active"),
        F.col("start_time").alias("range_start"),
        (F.col("end_time") + F.lit(TICK)).alias("range_end"),
    )


def _explode_join_buckets(is_active: Column) -> Column:
    """Emit one row per bid to join with unfiltered requests and, if ``is_active``, another for active-only requests."""
    return F.explode(
        F.when(is_active, F.lit([False, True])).otherwise(F.lit([False]))
    ).alias("active")


def _history_outcome(has_bid: Column) -> Column:
    return (
        F.when(F.col("bid_id").isNotNull(), codes.LISTED)
        .when(has_bid, codes.EMPTY)
        .otherwise(codes.NEVER_BID)
    )
