"""Compute the interval of a call log during which each auction is Active.

Only add, cancel and close calls determine whether an auction exists and when it ends; bids never do. Lifetimes
are therefore computed first, from that small subset of calls. The following columns hold log positions:

* ``listed``: the add that created the auction, or the start of the log for a stored auction.
* ``closed``: the first close after its expiry, or the end of the log.
* ``cancelled``: the first cancel of its product after it was listed, or null.
* ``ended``: the earlier of ``closed`` and ``cancelled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions.timestamps import (
    log_end_position,
    log_start_position,
    position,
    log_position_after,
)
from lotwise.operators.calls import filter_by_kind, requests
from lotwise.operators.listings import LISTING_TERM_COLUMNS, filter_valid_proposals
from lotwise.plans import folds
from lotwise.plans.joins import skew_aware_join, union_by_name, top_n_per_group
from lotwise.plans.ordered import OrderedGroups, running_min, with_running_aggregates
from lotwise.plans.search import SortedTable

# Session config for the maximum number of close calls to search locally within each task.
MAX_SEARCHED_CLOSES_SETTING = "spark.lotwise.searchedCloses"
DEFAULT_MAX_SEARCHED_CLOSES = 20_000


class CloseCallIndex:
    """Looks up the next close call after a log position. A close applies to all products, so there is no join key.

    There are usually few closes, so each task searches a local copy. Above the configured limit, they are instead
    unioned with the input rows and scanned in sorted order.
    """

    def __init__(self, commands: DataFrame) -> None:
        limit = int(
            commands.sparkSession.conf.get(
                MAX_SEARCHED_CLOSES_SETTING, str(DEFAULT_MAX_SEARCHED_CLOSES)
            )
        )
        self._closes = requests(commands, codes.CLOSE).select("ts", "seq")
        self._searchable = SortedTable.fetch(self._closes, limit)

    def next_after(self, df: DataFrame, after: Column, output_col: str) -> DataFrame:
        """Add ``output_col``: the first close following ``after``, or the end of the log. Requires ``auction_id``."""
        if self._searchable is not None:
            return df.withColumn(
                output_col,
                F.coalesce(self._searchable.first_above(after), log_end_position()),
            )
        closes = self._closes.select(
            position().alias("_place"), position().alias("_close")
        )
        combined = union_by_name([df.withColumn("_place", after), closes])
        with_next_close = with_running_aggregates(
            combined,
            ["_place", "auction_id"],
            backward=True,
            _next=running_min(F.col("_close")),
        )
        input_rows = with_next_close.where(F.col("_close").isNull())
        return input_rows.select(
            *df.columns, F.coalesce("_next", log_end_position()).alias(output_col)
        )


def compute_auction_lifetimes(
    active_auctions: DataFrame,
    calls: DataFrame,
    close_index: CloseCallIndex,
    groups: OrderedGroups,
) -> DataFrame:
    """Return one row per auction that is Active at any point, with ``listed``, ``ended`` and ``final_status``.

    ``active_auctions`` holds the stored Active auctions. ``calls`` holds the deduplicated adds, as proposals, and
    the cancels. ``groups`` partitions each product's calls across tasks.
    """
    cancels = (
        filter_by_kind(calls, codes.CANCEL)
        .where(F.col("product_id").isNotNull())
        .select("product_id", "ts", "seq", position().alias("cancel"))
    )
    adds = filter_valid_proposals(filter_by_kind(calls, codes.ADD)).select(
        "product_id",
        "ts",
        "seq",
        F.col("seq").alias("auction_id"),
        *LISTING_TERM_COLUMNS,
        "cap_price",
    )
    expiry_position = log_position_after(F.col("expire_date"))
    adds = close_index.next_after(
        close_index.next_after(adds, expiry_position, "closed"),
        position(),
        "next_close",
    )
    stored_auctions = close_index.next_after(
        active_auctions, expiry_position, "closed"
    ).withColumn("listed", log_start_position())

    first_cancels = cancels.groupBy("product_id").agg(
        F.min("cancel").alias("cancelled")
    )
    stored_lifetimes = _with_end_state(
        skew_aware_join(stored_auctions, first_cancels, "product_id", "left")
    )
    return union_by_name(
        [
            stored_lifetimes,
            _filter_accepted_listings(
                _get_candidate_listings(adds, stored_auctions, cancels, groups)
            ),
        ]
    )


def _get_candidate_listings(
    adds: DataFrame,
    stored_auctions: DataFrame,
    cancels: DataFrame,
    groups: OrderedGroups,
) -> DataFrame:
    """Return the adds that could be accepted: the first between any two calls that can release their product.

    A product's stored auctions are included as one placeholder listing with a null id, positioned at the log start.
    """
    log_start = log_start_position()
    placeholder_listings = (
        stored_auctions.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max("closed").alias("closed"))
        .withColumns({"ts": log_start["ts"], "seq": log_start["seq"]})
    )
    with_next_cancel = groups.scan(
        union_by_name([adds, placeholder_listings, cancels]),
        backward=True,
        cancelled=running_min(F.col("cancel")),
    )
    listings = with_next_cancel.where(F.col("cancel").isNull())
    first_listings = top_n_per_group(
        listings, ["product_id", "cancelled", "next_close"], ["ts", "seq"], 1
    )
    return first_listings.withColumn("listed", position()).drop(
        "ts", "seq", "cancel", "next_close", "rank"
    )


def _filter_accepted_listings(candidates: DataFrame) -> DataFrame:
    """Return the candidates whose product is not already in an Active auction when they are listed.

    A cancel releases the product regardless of earlier calls, so each (product, cancel) group is evaluated
    independently and contains at most one add per close.
    """
    partitioned = _with_end_state(candidates.repartition("product_id", "cancelled"))
    sorted_candidates = partitioned.sortWithinPartitions("product_id", "listed")
    return sorted_candidates.mapInArrow(
        folds.keep_disjoint, sorted_candidates.schema
    ).where(F.col("auction_id").isNotNull())


def _with_end_state(auctions: DataFrame) -> DataFrame:
    end_position = F.least("closed", "cancelled")
    final_status = (
        F.when(end_position == log_end_position(), codes.ACTIVE)
        .when(end_position == F.col("closed"), codes.CLOSED)
        .otherwise(codes.CANCELLED)
    )
    return auctions.withColumns(
        {"ended": end_position, "final_status": final_status}
    ).drop("closed", "cancelled")
