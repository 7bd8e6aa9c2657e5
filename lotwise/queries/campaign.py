"""Queries that process the full command log, across command kinds, and report on the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import at
from lotwise.jobs import auction, reports
from lotwise.operators import calls, history, monitoring
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import union_by_name
from lotwise.queries.trials import dry_run_campaign, create_scratch_store
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import read_state
from lotwise.sources.tables import Tables

OUTCOME_COLUMNS = ("seq", "kind", "outcome", "auction_id", "final_amount")


def apply_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Apply add, bid, cancel and close commands to the stored state and return one outcome per command.

    The result is equivalent to applying the commands sequentially in ``(ts, seq)`` order. An accepted add or bid
    also includes its auction and ``final_amount`` (the opening price or bid amount). Outcomes, auctions and bids
    are committed atomically.
    """
    tables = Tables(spark, folder)
    return auction.apply_batch(
        create_scratch_store(tables), tables.commands, tables, "log"
    ).select(*OUTCOME_COLUMNS)


def apply_commands_incremental(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime] = (datetime(2023, 11, 17), datetime(2023, 11, 24)),
) -> DataFrame:
    """Apply the log in batches split at the ``cuts`` timestamps and return the final auctions with bid totals.

    The second batch is submitted twice to simulate a scheduler retry. Batches are idempotent, so the retry is a no-op.
    """
    tables = Tables(spark, folder)
    store_path = create_scratch_store(tables)
    intervals = list(pairwise([datetime.min, *cuts, datetime.max]))
    for start, end in intervals[:2] + intervals[1:]:
        batch = tables.commands.where(
            (F.col("ts") >= at(start)) & (F.col("ts") < at(end))
        )
        auction.apply_batch(store_path, batch, tables, f"from {start}")
    state = read_state(spark, store_path)
    return monitoring.with_bid_totals(state.auctions, state.bids)


def rebuild_bid_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild auctions and bids from the command log alone and return all bids with the winners flagged."""
    tables = Tables(spark, folder)
    state = auction.rebuild_store(
        create_scratch_folder(spark, "store"),
        tables.commands,
        tables,
        tables.settings(),
    )
    return monitoring.build_bid_ledger(state.auctions, state.bids)


def rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every rejected add, bid and cancel command with its code and a human-readable reason."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    outcomes = dry_run_campaign(tables, settings).outcomes
    return reports.report_rejections(
        outcomes, settings, create_scratch_folder(spark, "reports")
    )


def rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rejected commands, including history requests made before the customer's first bid."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    campaign = dry_run_campaign(tables, settings).materialized()
    requests = calls.requests(tables.commands, codes.HISTORY, calls.IDENTITY_COLUMNS)
    history_rejections = history.to_rejection_outcomes(
        history.filter_customers_without_bids_as_of(requests, campaign)
    )
    return monitoring.rejections(
        union_by_name([campaign.outcomes, history_rejections]), settings
    )


def store_refusals(
    spark: SparkSession, folder: str, switch_at: datetime = datetime(2023, 11, 24)
) -> DataFrame:
    """Publish the commands rejected by any job on a state store, with the job and a human-readable reason.

    Commands before ``switch_at`` are processed by the combined batch job. The rest are processed one kind at a time
    by the listing, bidding, cancellation and history jobs.
    """
    tables = Tables(spark, folder)
    store_path = create_scratch_store(tables)
    is_before_switch = F.col("ts") < at(switch_at)
    remaining_commands = tables.commands.where(~is_before_switch)
    auction.apply_batch(
        store_path,
        tables.commands.where(is_before_switch),
        tables,
        "early",
        check_history=True,
    )
    auction.add_listings(store_path, remaining_commands, tables, "late")
    auction.place_bids(store_path, remaining_commands, tables, "late")
    auction.cancel_auctions(store_path, remaining_commands, "late")
    auction.answer_history(store_path, remaining_commands, "late")
    return reports.report_store_rejections(
        read_state(spark, store_path), create_scratch_folder(spark, "reports")
    )


def reschedule_campaign(
    spark: SparkSession,
    folder: str,
    changed_at: datetime = datetime(2023, 11, 12),
    start: datetime = datetime(2023, 11, 16),
    end: datetime = datetime(2023, 11, 29, 23, 59, 59),
) -> DataFrame:
    """Update the campaign dates between two batches and return one outcome per command across both.

    Commands at or after ``changed_at`` use the new dates. Existing auctions keep their original dates. An accepted
    add also includes its auction's start and expiry dates.
    """
    tables = Tables(spark, folder)
    store_path = create_scratch_store(tables)
    is_before_change = F.col("ts") < at(changed_at)
    auction.apply_batch(
        store_path, tables.commands.where(is_before_change), tables, "before the change"
    )
    auction.change_settings(spark, store_path, campaign_start=start, campaign_end=end)
    auction.apply_batch(
        store_path, tables.commands.where(~is_before_change), tables, "after the change"
    )
    state = read_state(spark, store_path)
    auction_dates = state.auctions.select(
        F.col("auction_id").alias("seq"), "start_date", "expire_date"
    )
    return (
        state.read(auction.OUTCOMES)
        .select(*OUTCOME_COLUMNS)
        .join(auction_dates, "seq", "left")
    )


def outcomes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count commands by day, kind and outcome code."""
    return monitoring.count_outcomes_by_day(
        dry_run_campaign(Tables(spark, folder)).outcomes
    )


def campaign_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of cancelled, closed and sold auctions, with revenue and margin."""
    tables = Tables(spark, folder)
    return monitoring.summarize_campaign_results(
        dry_run_campaign(tables), tables.product
    )


def documented_rules_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return commands whose result would differ if expiry dates were clamped and explicit first bids were accepted.

    The log is applied twice with independent state, so differences propagate to later commands.
    """
    tables = Tables(spark, folder)
    settings = tables.settings()
    coded_run, documented_run = run_concurrently(
        spark,
        lambda: dry_run_campaign(tables, settings),
        lambda: dry_run_campaign(tables, settings.as_documented()),
    )
    return monitoring.diff_outcomes(
        coded=coded_run.outcomes, documented=documented_run.outcomes
    )


def late_call_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return commands whose result differs between the live run, which drops late data, and a complete-log run.

    This includes the late commands, which have a null ``live_outcome``, and every command affected by dropping them.
    Use it to reconcile the two runs and to assess whether the allowed lateness is sufficient.
    """
    tables = Tables(spark, folder)
    on_time_tables = Tables(
        spark, folder, commands=tables.commands.where(~rules.is_late())
    )
    complete_run, live_run = run_concurrently(
        spark,
        lambda: dry_run_campaign(tables),
        lambda: dry_run_campaign(on_time_tables),
    )
    return monitoring.diff_outcomes(
        complete=complete_run.outcomes, live=live_run.outcomes
    )


def blocked_relistings(spark: SparkSession, folder: str) -> DataFrame:
    """Return expired auctions that blocked a relisting because they had not been closed yet."""
    tables = Tables(spark, folder)
    settings = tables.settings()
    return monitoring.find_blocked_relistings(
        dry_run_campaign(tables, settings), tables.commands, settings
    )


def lost_first_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return auctions that have no bids because otherwise valid first bids were ignored."""
    return monitoring.find_lost_first_bids(dry_run_campaign(Tables(spark, folder)))


def auction_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each auction's version history (SCD Type 2) for point-in-time lookups.

    Each version holds the status and high bid in effect from ``valid_from`` until ``valid_to``.
    """
    return reports.record_auction_versions(
        dry_run_campaign(Tables(spark, folder)), create_scratch_folder(spark, "reports")
    )


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with bid attempts but no Active auction or listing request."""
    tables = Tables(spark, folder)
    return monitoring.find_unmet_demand(tables.commands, tables.auctions, tables)
