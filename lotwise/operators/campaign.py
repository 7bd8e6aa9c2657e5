"""Apply a mixed log of add, bid, cancel and close calls.

The result is equivalent to executing the calls sequentially in ``(ts, seq)`` order, using each call's ``ts``
as the current time. It is computed in three steps: determine every auction's lifetime, match each call to its
Active auction, and evaluate each auction's bids in order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import money
from lotwise.functions.timestamps import log_start_position, position
from lotwise.operators import bidding
from lotwise.operators.calls import filter_by_kind, summarize_calls
from lotwise.operators.ladder import compute_running_high_bids
from lotwise.operators.lifetimes import CloseCallIndex, compute_auction_lifetimes
from lotwise.operators.listings import LISTING_TERM_COLUMNS, build_listing_proposals
from lotwise.operators.settlement import standings_to_bids, winning_bids
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import SLICE_COLUMN, OrderedGroups, running_min, task_rows
from lotwise.settings import Settings
from lotwise.sources.schemas import AUCTIONS
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables

CALL_COLUMNS = ("seq", "ts", "kind", "product_id", "customer_id", "amount")
# The retail tables that calls are validated against.
CAMPAIGN_TABLES = ("product", "inventory", "customer_account")


@dataclass(frozen=True)
class CampaignResult:
    """The result of applying a call log to the stored auctions and bids.

    ``outcomes`` has one row per call: the call's columns, ``outcome``, and ``auction_id`` and ``final_amount``
    for accepted adds and bids. ``met_auction_id`` is the Active auction matched to the call, accepted or not.
    ``lifetimes`` has one row per auction that was Active at some point.
    """

    stored_auctions: DataFrame
    stored_bids: DataFrame
    lifetimes: DataFrame
    outcomes: DataFrame

    def materialized(self) -> CampaignResult:
        """Return a copy with ``outcomes`` materialized, for callers that read them repeatedly."""
        return replace(self, outcomes=materialize(self.outcomes))

    def new_bids(self) -> DataFrame:
        """Return the accepted bids in the bids table schema."""
        bid_outcomes = filter_by_kind(self.outcomes, codes.BID).withColumnRenamed(
            "final_amount", "bid_amount"
        )
        return bidding.accepted_bids(bid_outcomes)

    def bids(self) -> DataFrame:
        """Return the bids table after applying the log."""
        return self.stored_bids.unionByName(self.new_bids())

    def standings(self) -> DataFrame:
        """Return the final state of each auction in ``lifetimes``, with its leading bid."""
        leading_bids = winning_bids(
            union_by_name([standings_to_bids(self.lifetimes), self.new_bids()])
        ).drop("bid_count")
        final_status = F.col("final_status")
        column_updates = {
            "status": final_status,
            "end_date": F.when(
                final_status == codes.ACTIVE, F.col("end_date")
            ).otherwise(F.col("ended.ts")),
            "winner_bid": F.when(
                final_status == codes.CLOSED, F.col("high_bid_id")
            ).otherwise(F.col("winner_bid")),
        }
        leading_bid_columns = ("high_bid", "high_bid_id", "leader_id")
        joined = self.lifetimes.drop(*leading_bid_columns).join(
            leading_bids, "auction_id", "left"
        )
        return joined.withColumns(column_updates).select(
            *AUCTIONS.names, *leading_bid_columns
        )

    def changed_auctions(self) -> DataFrame:
        """Return the auctions the log listed or ended, in the auctions table schema. Bids do not count as changes."""
        is_changed = (F.col("listed") != log_start_position()) | (
            F.col("final_status") != codes.ACTIVE
        )
        return (
            replace(self, lifetimes=self.lifetimes.where(is_changed))
            .standings()
            .select(*AUCTIONS.names)
        )

    def auctions(self) -> DataFrame:
        """Return the auctions table after applying the log."""
        inactive_auctions = self.stored_auctions.where(
            ~F.col("status").eqNullSafe(codes.ACTIVE)
        )
        return inactive_auctions.unionByName(self.standings().select(*AUCTIONS.names))

    def changes(self) -> DataFrame:
        """Return one row per auction change event (listing, accepted bid or end), with the new ``status``."""
        key_columns = ("auction_id", "product_id")
        final_status = F.col("final_status")
        end_kind = F.when(final_status == codes.CLOSED, codes.CLOSE).otherwise(
            codes.CANCEL
        )
        listed_auctions = self.lifetimes.where(F.col("listed") != log_start_position())
        accepted_bids = filter_by_kind(self.outcomes, codes.BID).where(
            rules.is_accepted()
        )
        ended_auctions = self.lifetimes.where(final_status != codes.ACTIVE)
        change_events = [
            listed_auctions.select(
                *key_columns, "listed.*", F.lit(codes.ADD).alias("kind")
            ),
            accepted_bids.select(
                *key_columns,
                "ts",
                "seq",
                "kind",
                F.col("final_amount").alias("bid_amount"),
            ),
            ended_auctions.select(
                *key_columns,
                "ended.*",
                end_kind.alias("kind"),
                final_status.alias("status"),
            ),
        ]
        return union_by_name(change_events).fillna({"status": codes.ACTIVE})


def apply_commands(
    commands: DataFrame,
    auctions: DataFrame,
    bids: DataFrame,
    tables: Tables,
    settings: Settings,
    call_summary: DataFrame | None = None,
) -> CampaignResult:
    """Apply a raw call log to the stored ``auctions`` and ``bids``.

    Redelivered rows are deduplicated, and non-mutating calls are ignored. ``tables`` supplies the products,
    inventory and customer accounts, which are treated as static for the whole log.

    The log is scanned for :func:`summarize_calls`, unless the caller passes a materialized ``call_summary``, and
    again for its bids. Only hot products (skewed keys) require additional passes.
    """
    if call_summary is None:
        call_summary = materialize(summarize_calls(commands))
    non_bid_calls = filter_by_kind(
        call_summary, codes.ADD, codes.CANCEL, codes.CLOSE
    ).select(*CALL_COLUMNS, "expire_date")
    # Run these four steps concurrently: they are independent, and each is too small to saturate a cluster.
    listing_calls, active, groups, close_index = run_concurrently(
        tables.spark,
        lambda: materialize(build_listing_proposals(non_bid_calls, tables, settings)),
        lambda: materialize(
            bidding.active_auctions(
                auctions, bids, tables.product, settings, winning_bids
            )
        ),
        lambda: OrderedGroups.measure(
            filter_by_kind(commands, *codes.MUTATING_KINDS),
            "product_id",
            ["ts", "seq"],
            call_summary,
        ),
        lambda: CloseCallIndex(call_summary),
    )
    lifetimes = materialize(
        compute_auction_lifetimes(
            active.drop("status", "bid_count"), listing_calls, close_index, groups
        )
    )

    bid_calls = groups.thin_copies(
        filter_by_kind(commands, codes.BID).select(*CALL_COLUMNS)
    )
    calls = union_by_name(
        [
            bidding.check_bidders(bid_calls, tables.customer_account),
            listing_calls.select(*CALL_COLUMNS, "product_refusal", "date_refusal"),
        ]
    )
    outcomes = _assign_outcomes(
        _attach_active_auctions(calls, lifetimes, groups), groups, settings
    )
    return CampaignResult(auctions, bids, lifetimes, outcomes)


def filter_affected_auctions(active: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the Active auctions whose product appears in the log or that expire before its last close call.

    The output of :func:`summarize_calls` can be passed in place of the full log.
    """
    close_time = F.when(F.col("kind") == codes.CLOSE, F.col("ts"))
    row_count, last_close_time = commands.agg(
        F.count("*"), F.max(close_time).cast("string")
    ).first()
    referenced_products = (
        commands.select("product_id").distinct().withColumn("is_named", F.lit(True))
    )
    if row_count > task_rows(commands.sparkSession):
        # Force a sort-merge join: call summary files are so small that Spark would broadcast even a long product list.
        referenced_products = referenced_products.hint("merge")
    is_expired = F.col("expire_date") < F.lit(last_close_time).cast("timestamp_ntz")
    return (
        skew_aware_join(active, referenced_products, "product_id", "left")
        .where(F.col("is_named") | is_expired)
        .drop("is_named")
    )


def _attach_active_auctions(
    calls: DataFrame, lifetimes: DataFrame, groups: OrderedGroups
) -> DataFrame:
    """Add the id and terms of the product's Active auction as of each call.

    Each auction is inserted into its product's call timeline at its end position. A backward scan then picks,
    for each call, the first of the auctions that have not yet ended: stored auctions first, highest id first,
    followed by new auctions in listing order.
    """
    auction_columns = ("auction_id", *LISTING_TERM_COLUMNS, "cap_price", "high_bid")
    sort_key = F.struct(
        "listed", F.bitwise_not("auction_id").alias("newest_first"), *auction_columns
    )
    auctions_by_end = lifetimes.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", "ended.ts", "ended.seq"
    )
    timeline = groups.with_slice(
        union_by_name([calls, auctions_by_end.agg(F.min(sort_key).alias("ending"))])
    )
    scanned = groups.scan(timeline, backward=True, ahead=running_min(F.col("ending")))
    is_listed = F.col("ahead.listed") <= position()
    return scanned.where(F.col("kind").isNotNull()).select(
        *calls.columns,
        SLICE_COLUMN,
        *(
            F.when(is_listed, F.col("ahead")[name]).alias(name)
            for name in auction_columns
        ),
    )


def _assign_outcomes(
    matched_calls: DataFrame, groups: OrderedGroups, settings: Settings
) -> DataFrame:
    """Compute each call's outcome. An accepted add is matched to the auction it created, whose id is its ``seq``."""
    kind = F.col("kind")
    auction_id = F.col("auction_id")
    already_listed_reason = F.when(auction_id != F.col("seq"), codes.ALREADY_LISTED)
    rejection_reason = (
        F.when(
            kind == codes.ADD,
            F.coalesce("product_refusal", already_listed_reason, "date_refusal"),
        )
        .when(
            kind == codes.BID,
            F.coalesce(
                rules.bidder_rejection_reason(),
                rules.bid_window_rejection_reason(settings),
            ),
        )
        .when((kind == codes.CANCEL) & auction_id.isNull(), codes.NOT_IN_AUCTION)
    )
    validated = matched_calls.select(
        *CALL_COLUMNS,
        SLICE_COLUMN,
        "auction_id",
        "initial_bid_price",
        "cap_price",
        "high_bid",
        rejection_reason.alias("refusal"),
    )
    is_bid = kind == codes.BID
    with_high_bids = compute_running_high_bids(
        validated, is_bid & F.col("refusal").isNull(), groups, settings
    )
    outcome = rules.outcome(
        F.col("refusal"), F.when(is_bid, rules.bid_amount_rejection_reason(settings))
    )
    inserts_row = rules.is_accepted() & kind.isin(codes.ADD, codes.BID)
    amount = F.when(is_bid, money(rules.offered_amount(settings))).otherwise(
        F.col("initial_bid_price")
    )
    return with_high_bids.withColumn("outcome", outcome).select(
        *CALL_COLUMNS,
        "outcome",
        F.when(inserts_row, auction_id).alias("auction_id"),
        F.when(inserts_row, amount).alias("final_amount"),
        F.when(kind != codes.CLOSE, auction_id).alias("met_auction_id"),
    )
