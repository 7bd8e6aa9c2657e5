"""Time-based analysis of calls: customer sessionization and bid response to listings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions.timestamps import at
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import OrderedGroups, running_max
from lotwise.plans.ranges import compute_range_totals

# Inactivity longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)
# How long after a listing request a bid counts as a response to it.
RESPONSE_TIME = timedelta(hours=6)


def sessionize_calls(
    calls: DataFrame,
    prior_activity: DataFrame | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count bid and history calls per customer, session and product. Redelivered calls are deduplicated.

    ``prior_activity`` holds rows of a previous result whose sessions these calls may extend. The result stays at
    product grain so that an extended session can still count its distinct products. Spark's session windows
    would also do the grouping, but would put all of a customer's calls in one task.
    """
    is_bid = F.col("kind") == codes.BID
    activity = calls.distinct().withColumns(
        {
            "product_id": F.when(is_bid, F.col("product_id")),
            "last_ts": F.col("ts"),
            "bid_requests": is_bid.cast("long"),
            "history_requests": (~is_bid).cast("long"),
        }
    )
    if prior_activity is not None:
        # Use product_id in place of the sequence number so that a very large session can still be sliced.
        resumed = prior_activity.withColumnRenamed("session_start", "ts").withColumn(
            "seq", F.col("product_id")
        )
        calls = union_by_name([calls, resumed])
        activity = union_by_name([activity, resumed])

    groups = OrderedGroups.measure(calls, "customer_id", ["ts", "seq"])
    with_previous_ts = groups.scan(
        activity, previous=running_max(F.col("last_ts"), inclusive=False)
    )
    is_session_start = F.col("previous").isNull() | (
        F.col("ts") > F.col("previous") + F.lit(gap)
    )
    sessionized = groups.scan(
        with_previous_ts,
        session_start=running_max(F.when(is_session_start, F.col("ts"))),
    )
    return sessionized.groupBy("customer_id", "session_start", "product_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("bid_requests").alias("bid_requests"),
        F.sum("history_requests").alias("history_requests"),
    )


def filter_sessions_active_since(activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all :func:`sessionize_calls` rows of the sessions that have a call at or after ``cutoff``."""
    recent = activity.where(F.col("last_ts") >= at(cutoff))
    earliest_starts = recent.groupBy("customer_id").agg(
        F.min("session_start").alias("oldest_start")
    )
    return skew_aware_join(
        activity,
        earliest_starts,
        "customer_id",
        "left_semi",
        [F.col("session_start") >= F.col("oldest_start")],
    )


def summarize_sessions(activity: DataFrame) -> DataFrame:
    """Aggregate :func:`sessionize_calls` output per session, counting calls by kind and products bid on."""
    return activity.groupBy("customer_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("bid_requests").alias("bid_requests"),
        F.sum("history_requests").alias("history_requests"),
        F.count("product_id").alias("product_count"),
    )


def listing_response(
    add_calls: DataFrame,
    bid_calls: DataFrame,
    response_window: timedelta = RESPONSE_TIME,
) -> DataFrame:
    """For each add call, return the count and earliest time of its product's bid calls within ``response_window``.

    Both accepted and rejected calls count, and redeliveries are deduplicated. A bid can match several add calls.
    """
    ranges = add_calls.select(
        "seq",
        "product_id",
        F.col("ts").alias("range_start"),
        (F.col("ts") + F.lit(response_window)).alias("range_end"),
    )
    distinct_bids = (
        bid_calls.select("seq", "product_id", "ts")
        .distinct()
        .withColumn("bid_requests", F.lit(1))
    )
    return compute_range_totals(
        ranges.distinct(), distinct_bids, "product_id", "ts", ["bid_requests"]
    ).select(
        "seq",
        "product_id",
        F.col("range_start").alias("listed_at"),
        "bid_requests",
        F.col("first_time").alias("first_bid_at"),
    )
