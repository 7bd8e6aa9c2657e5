"""Compute the high bid in effect for each bid, where every accepted bid raises the minimum for the next.

A running maximum is not enough, because only accepted bids count: with a high bid of 50.62, an offer of
50.65 is rejected and a later 50.67 is accepted. Each auction's bids are therefore processed sequentially.

A hot auction is split into slices that run in parallel, which requires the high bid at the start of each slice. An
offer's *level* is its amount minus one increment per earlier automatic bid. The accepted level always stays within one
increment of the record (running maximum) level, so only the few offers just above the record can be the first that a
slice accepts. Each slice precomputes the exit level for each candidate, and only these small lookup tables are chained.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.functions.money import money
from lotwise.plans import folds
from lotwise.plans.ordered import SLICE_COLUMN, OrderedGroups
from lotwise.settings import Settings
from lotwise.sources.scratch import materialize

_TERMS = ("high_bid", "initial_bid_price", "cap_price")
_AUCTION_SLICE = ["auction_id", SLICE_COLUMN]
_TABLE_SCHEMA = f"auction_id long, {SLICE_COLUMN} int, first_level decimal(19,4), exit_level decimal(19,4)"


def compute_running_high_bids(
    df: DataFrame, is_eligible_bid: Column, groups: OrderedGroups, settings: Settings
) -> DataFrame:
    """Replace the stored ``high_bid`` with the high bid in effect for each bid, and deduplicate calls.

    ``df`` must contain ``amount``, the auction id and terms, and the slice column of ``groups``, which is keyed by
    product. ``is_eligible_bid`` selects the bids placed in time; other rows pass through without leaving the JVM.
    """
    bids = df.where(is_eligible_bid)
    passthrough_rows = df.where(~is_eligible_bid).distinct().drop(SLICE_COLUMN)
    if groups.is_sliced:
        # A product accepts bids in one auction at a time, so at most one auction spans each slice boundary.
        entry_bids = F.broadcast(
            _compute_slice_entry_bids(bids.where(groups.is_hot()), groups, settings)
        )
        bids = bids.join(entry_bids, _AUCTION_SLICE, "left").withColumn(
            "high_bid", F.coalesce("_entry", "high_bid")
        )
    scan_high_bids = partial(
        folds.climb,
        by=_AUCTION_SLICE,
        increment=_get_bid_increment(settings),
        stated_bid_opens=settings.accept_explicit_first_bid,
        columns=passthrough_rows.columns,
    )
    sorted_bids = bids.repartition(*groups.partition).sortWithinPartitions(
        *_AUCTION_SLICE, "ts", "seq"
    )
    return sorted_bids.mapInArrow(scan_high_bids, passthrough_rows.schema).union(
        passthrough_rows
    )


def _get_bid_increment(settings: Settings) -> Decimal:
    """Return the amount an automatic bid adds to the high bid, floored at zero so the high bid never decreases."""
    return max(settings.min_increase, Decimal(0))


def _compute_slice_entry_bids(
    bids: DataFrame, groups: OrderedGroups, settings: Settings
) -> DataFrame:
    """Compute ``_entry``, the high bid at the start of each slice, for auctions that span multiple slices."""
    slice_window = Window.partitionBy(*groups.partition, "auction_id").orderBy(
        "ts", "seq"
    )
    distinct_bids = bids.select(
        *groups.partition, "auction_id", "ts", "seq", "amount", *_TERMS
    ).distinct()
    with_automatic_count = distinct_bids.withColumn(
        "automatic", F.count_if(F.col("amount").isNull()).over(slice_window)
    )
    increment = F.lit(_get_bid_increment(settings))
    amount = F.col("amount")
    cap = F.col("cap_price")
    local_level = F.when(
        cap.isNull() | (amount <= cap), amount - increment * F.col("automatic")
    )
    offers = materialize(with_automatic_count.withColumn("local_level", local_level))

    slices = materialize(_compute_slice_start_state(offers, settings))
    exit_tables = _exit_tables(offers, slices, settings)
    sorted_tables = exit_tables.repartition("auction_id").sortWithinPartitions(
        *_AUCTION_SLICE, "first_level"
    )
    exit_levels = sorted_tables.mapInArrow(
        partial(
            folds.chain_exits, by=_AUCTION_SLICE, increment=_get_bid_increment(settings)
        ),
        _TABLE_SCHEMA,
    )

    accepted_level = F.max("exit_level").over(_preceding_slices_window())
    uncapped_bid = F.coalesce(
        accepted_level, _min_bid_level(settings) - increment
    ) + increment * F.col("automatic_before")
    # Automatic bids stop at the last increment within the cap, after which no offer can be accepted.
    capped_bid = (
        F.when(uncapped_bid > cap, cap - F.pmod(cap - uncapped_bid, increment))
        if _get_bid_increment(settings)
        else F.lit(None)
    )
    has_automatic_opening_bid = (F.col("automatic_before") > 0) & (
        cap.isNull() | (F.col("initial_bid_price") <= cap)
    )
    has_high_bid = (
        F.col("high_bid").isNotNull()
        | accepted_level.isNotNull()
        | has_automatic_opening_bid
    )
    entry_bid = F.when(
        has_high_bid,
        money(F.greatest("high_bid", F.coalesce(capped_bid, uncapped_bid))),
    )
    return slices.join(exit_levels, _AUCTION_SLICE, "left").select(
        *_AUCTION_SLICE, entry_bid.alias("_entry")
    )


def _compute_slice_start_state(offers: DataFrame, settings: Settings) -> DataFrame:
    """Compute the automatic bid count and maximum level (``record``) before each slice of a multi-slice auction."""
    slice_totals = offers.groupBy(*_AUCTION_SLICE, *_TERMS).agg(
        F.max("automatic").alias("automatic"),
        F.max("local_level").alias("best"),
        F.max(F.when(F.col("automatic") > 0, F.col("local_level"))).alias(
            "best_after_automatic"
        ),
    )
    slice_totals = slice_totals.withColumn(
        "automatic_before",
        F.coalesce(F.sum("automatic").over(_preceding_slices_window()), F.lit(0)),
    )
    max_local_level = F.when(_accepts_explicit_bids(settings), F.col("best")).otherwise(
        F.col("best_after_automatic")
    )
    start_state = slice_totals.withColumns(
        {
            "record": F.max(_to_global_level(max_local_level, settings)).over(
                _preceding_slices_window()
            ),
            "slices": F.count("*").over(Window.partitionBy("auction_id")),
        }
    )
    return start_state.where(F.col("slices") > 1).select(
        *_AUCTION_SLICE, *_TERMS, "automatic_before", "record"
    )


def _exit_tables(offers: DataFrame, slices: DataFrame, settings: Settings) -> DataFrame:
    """Build a lookup table per slice that maps each candidate first accepted level to the resulting exit level.

    The candidates are the slice's running maxima up to one increment above the prior ``record``, plus the next one.
    This gives at most one row per smallest monetary unit in an increment, regardless of the slice's bid count.
    """
    offers_with_state = offers.join(F.broadcast(slices.drop(*_TERMS)), _AUCTION_SLICE)
    eligible_level = F.when(
        _accepts_explicit_bids(settings) | (F.col("automatic") > 0),
        F.col("local_level"),
    )
    level = F.col("level")
    prior_slices_max = F.col("record")
    previous_max = F.col("previous")
    preceding_rows = (
        Window.partitionBy(*_AUCTION_SLICE)
        .orderBy("ts", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    may_be_first = previous_max.isNull() | (
        previous_max < prior_slices_max + F.lit(_get_bid_increment(settings))
    ).eqNullSafe(True)
    running_maxima = (
        offers_with_state.withColumn(
            "level", _to_global_level(eligible_level, settings)
        )
        .where(
            level.isNotNull() & (prior_slices_max.isNull() | (level > prior_slices_max))
        )
        .withColumn("previous", F.max(level).over(preceding_rows))
        .where(previous_max.isNull() | (level > previous_max))
        .select(*_AUCTION_SLICE, "level", may_be_first.alias("may_be_first"))
    )
    build_exit_table = partial(
        folds.tabulate_exits, by=_AUCTION_SLICE, increment=_get_bid_increment(settings)
    )
    return running_maxima.sortWithinPartitions(*_AUCTION_SLICE, "level").mapInArrow(
        build_exit_table, _TABLE_SCHEMA
    )


def _accepts_explicit_bids(settings: Settings) -> Column:
    """Return whether explicit bids are eligible from the start of a slice, not only after its first automatic bid."""
    return (
        F.col("high_bid").isNotNull()
        | (F.col("automatic_before") > 0)
        | F.lit(settings.accept_explicit_first_bid)
    )


def _min_bid_level(settings: Settings) -> Column:
    return F.coalesce(
        F.col("high_bid") + F.lit(_get_bid_increment(settings)), "initial_bid_price"
    )


def _to_global_level(local_level: Column, settings: Settings) -> Column:
    """Convert a slice-local level to an auction-wide level, or null if it is below the initial minimum."""
    level = local_level - F.lit(_get_bid_increment(settings)) * F.col(
        "automatic_before"
    )
    return money(F.when(level >= _min_bid_level(settings), level))


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("auction_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
