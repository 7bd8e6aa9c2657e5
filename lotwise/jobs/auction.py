"""Jobs that update the auction store. Each job applies its changes in a single atomic commit.

Jobs that take a ``batch`` name record it in the commit and are idempotent: resubmitting the batch is a no-op that
returns the original outcomes. Calls are also deduplicated across batches, so no call is ever applied twice.
``settings`` defaults to the settings saved in the store.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import at, position, log_position
from lotwise.operators import bidding, calls, history, listings, migration, settlement
from lotwise.operators.campaign import apply_commands, filter_affected_auctions
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ranges import count_rows_per_key
from lotwise.settings import Settings
from lotwise.sources.scratch import materialize, scratch_scope
from lotwise.sources.store import AuctionStore, init_state, read_state
from lotwise.sources.tables import Tables, create_literal_df

# Log tables written by the jobs, stored alongside the auctions and bids tables.
OUTCOMES = "outcomes"
AUCTION_CHANGES = "auction_changes"
LISTING_OUTCOMES = "listing_outcomes"
BID_OUTCOMES = "bid_outcomes"
CANCEL_OUTCOMES = "cancel_outcomes"
HISTORY_REJECTIONS = "history_refusals"
QUARANTINE_TABLES = {"auctions": "quarantined_auctions", "bids": "quarantined_bids"}

_KIND_BY_OUTCOME_TABLE = {
    LISTING_OUTCOMES: codes.ADD,
    BID_OUTCOMES: codes.BID,
    CANCEL_OUTCOMES: codes.CANCEL,
}
_JOB_BY_OUTCOME_TABLE = {
    OUTCOMES: "apply_commands",
    LISTING_OUTCOMES: "add_listings",
    BID_OUTCOMES: "place_bids",
    CANCEL_OUTCOMES: "cancel_auctions",
}
_HISTORY_JOB = "bid_history"
_RECORDED_OUTCOME_SCHEMA = "seq long, job string, ts timestamp_ntz, kind string, product_id long, customer_id long, outcome string"


@scratch_scope()
def add_listings(
    path: str,
    commands: DataFrame,
    tables: Tables,
    batch: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Evaluate add calls, store the accepted ones as Active auctions and return the outcomes."""
    store = read_state(tables.spark, path)
    if not store.has_batch(LISTING_OUTCOMES, batch):
        store = _prepare_store_for_batch(store, commands, codes.ADD)
        requests = calls.requests(
            _filter_unprocessed_commands(
                store, calls.filter_by_kind(commands, codes.ADD)
            ),
            codes.ADD,
            calls.IDENTITY_COLUMNS,
        )
        outcomes = listings.evaluate_listing_requests(
            requests, store.active_auctions, tables, settings or store.settings()
        )
        store = store.record_batch(LISTING_OUTCOMES, batch, outcomes)
        accepted = store.read_newest(LISTING_OUTCOMES).where(rules.is_accepted())
        store = store.upsert_auctions(listings.to_auction_rows(accepted)).commit()
    return store.batch_outcomes(LISTING_OUTCOMES, batch)


@scratch_scope()
def place_bids(
    path: str,
    commands: DataFrame,
    tables: Tables,
    batch: str,
    settings: Settings | None = None,
) -> DataFrame:
    """Evaluate bid calls in order, store the accepted bids and return the outcomes."""
    store = read_state(tables.spark, path)
    if not store.has_batch(BID_OUTCOMES, batch):
        store, settings = (
            _prepare_store_for_batch(store, commands, codes.BID),
            settings or store.settings(),
        )
        new_calls = _filter_unprocessed_commands(
            store, calls.filter_by_kind(commands, codes.BID)
        )
        outcomes = bidding.evaluate_bids(
            new_calls, store.active_auctions, store.contending_bids, tables, settings
        )
        store = store.record_batch(BID_OUTCOMES, batch, outcomes)
        store = store.append(
            {"bids": bidding.accepted_bids(store.read_newest(BID_OUTCOMES))}
        ).commit()
    return store.batch_outcomes(BID_OUTCOMES, batch)


@scratch_scope()
def cancel_auctions(path: str, commands: DataFrame, batch: str) -> DataFrame:
    """Evaluate cancel calls, mark the matching auctions Cancelled and return the outcomes."""
    store = read_state(commands.sparkSession, path)
    if not store.has_batch(CANCEL_OUTCOMES, batch):
        store = _prepare_store_for_batch(store, commands, codes.CANCEL)
        active_auctions = store.active_auctions
        new_calls = _filter_unprocessed_commands(
            store, calls.filter_by_kind(commands, codes.CANCEL)
        )
        outcomes = settlement.evaluate_cancel_requests(
            calls.requests(new_calls, codes.CANCEL, calls.IDENTITY_COLUMNS),
            active_auctions,
        )
        store = store.record_batch(CANCEL_OUTCOMES, batch, outcomes)
        updated_auctions = settlement.cancel_auctions(
            active_auctions, store.read_newest(CANCEL_OUTCOMES)
        )
        store = store.upsert_auctions(
            updated_auctions.where(rules.has_status(codes.CANCELLED))
        ).commit()
    return store.batch_outcomes(CANCEL_OUTCOMES, batch)


def answer_history(path: str, commands: DataFrame, batch: str) -> DataFrame:
    """Answer history calls from the current store state, recording rejections for customers with no bids."""
    store = read_state(commands.sparkSession, path)
    requests = materialize(
        calls.requests(commands, codes.HISTORY, calls.IDENTITY_COLUMNS)
    )
    bid_counts = count_rows_per_key(requests, store.bids, "customer_id")
    if not store.has_batch(HISTORY_REJECTIONS, f"{_HISTORY_JOB} {batch}"):
        with scratch_scope():
            rejected_requests = history.filter_customers_without_bids(
                _filter_unprocessed_commands(store, requests, [HISTORY_REJECTIONS]),
                bid_counts,
            )
            store = _record_history_rejections(
                store.tidied(), rejected_requests, _HISTORY_JOB, batch
            ).commit()
    return history.bid_history(
        requests.drop("product_id").distinct(), store.bids, store.auctions, bid_counts
    )


def close_expired(spark: SparkSession, path: str, as_of: datetime) -> AuctionStore:
    """Close every Active auction that expired before ``as_of`` and record its winner.

    If the store has a live feed, ``as_of`` is capped at the feed's watermark, since a winning bid may still be in
    flight. Auctions that expired after the watermark are left for the next run.
    """
    store = read_state(spark, path).tidied()
    as_of = min(as_of, get_feed_watermark(store) or as_of)
    updated_auctions = settlement.close_expired(
        store.active_auctions, store.contending_bids, as_of
    )
    return store.upsert_auctions(
        updated_auctions.where(rules.has_status(codes.CLOSED))
    ).commit()


def list_clearance_stock(path: str, tables: Tables) -> DataFrame:
    """Create and return listings with default terms for all eligible products not already in auction.

    A rerun creates no listings, because those products are then in auction.
    """
    store = read_state(tables.spark, path).tidied()
    new_listings = materialize(
        listings.build_clearance_listings(store.auctions, tables, store.settings())
    )
    store.upsert_auctions(listings.to_auction_rows(new_listings)).commit()
    return new_listings


def change_settings(
    spark: SparkSession,
    path: str,
    min_increase: Decimal | None = None,
    max_price_ratio: float | None = None,
    campaign_start: datetime | None = None,
    campaign_end: datetime | None = None,
) -> AuctionStore:
    """Update the given settings. Existing auctions, bids and outcomes are unchanged."""
    store = read_state(spark, path)
    new_settings = store.settings().changed(
        min_increase, max_price_ratio, campaign_start, campaign_end
    )
    return store.with_settings(new_settings).commit()


def load_state(path: str, auctions: DataFrame, bids: DataFrame) -> AuctionStore:
    """Overwrite the store's auctions and bids, e.g. when migrating from another system. Settings are unchanged."""
    return read_state(auctions.sparkSession, path).with_rows(auctions, bids).commit()


@scratch_scope()
def migrate_store(tables: Tables, path: str) -> AuctionStore:
    """Create a new store from exported auctions and bids, quarantining rows that fail validation.

    All four tables are committed atomically. If the migration has already completed, the existing store is
    returned. Raises ``FileExistsError`` if ``path`` holds a store that was not created by a migration.
    """
    store = AuctionStore.latest(tables.spark, path)
    if store.version and not store.notes.get("migrated"):
        raise FileExistsError(f"{path} already holds an auction store")
    if not store.version:
        validated_dfs = migration.validate_migration(tables)
        is_loaded = F.col("verdict") == migration.LOADED
        valid_dfs = [df.where(is_loaded).drop("verdict") for df in validated_dfs]
        quarantined_dfs = {
            table: df.where(~is_loaded)
            for table, df in zip(QUARANTINE_TABLES.values(), validated_dfs)
        }
        store.with_rows(*valid_dfs, **quarantined_dfs).note(migrated=True).commit()
    return init_state(tables.spark, path)


@scratch_scope()
def apply_batch(
    path: str,
    commands: DataFrame,
    tables: Tables,
    batch: str,
    settings: Settings | None = None,
    check_history: bool = False,
) -> DataFrame:
    """Apply the next batch of the mixed call log and return its outcomes.

    Batches must be submitted in event-time order. Calls processed by an earlier batch are skipped. An unprocessed
    call that precedes the last applied position can no longer be applied and fails the batch. With
    ``check_history``, history calls made before the customer's first bid are recorded as rejected.
    """
    store = read_state(tables.spark, path)
    if not store.has_batch(OUTCOMES, batch):
        store = _prepare_store_for_batch(store, commands, *codes.MUTATING_KINDS)
        store = stage_campaign(
            store, commands, tables, batch, settings, check_history=check_history
        ).commit()
    return store.batch_outcomes(OUTCOMES, batch)


def rebuild_store(
    path: str, commands: DataFrame, tables: Tables, settings: Settings
) -> AuctionStore:
    """Rebuild auctions and bids in a new store at ``path`` by replaying the call log.

    Ids are derived from the calls, so rebuilds are deterministic. An interrupted rebuild can be rerun, and a
    completed one is returned unchanged. Raises ``FileExistsError`` if ``path`` holds a store that was not created
    by a rebuild.
    """
    store = AuctionStore.latest(tables.spark, path)
    if store.version and not store.notes.get("rebuilt"):
        raise FileExistsError(f"{path} already holds an auction store")
    if not store.version:
        store.note(rebuilt=True).commit()
    init_state(tables.spark, path, settings)
    apply_batch(path, commands, tables, "rebuild", settings)
    return read_state(tables.spark, path)


def stage_campaign(
    store: AuctionStore,
    commands: DataFrame,
    tables: Tables,
    batch: str,
    settings: Settings | None = None,
    log_changes: bool = False,
    check_history: bool = False,
) -> AuctionStore:
    """Stage the outcomes, bids and auctions produced by ``commands``. The caller is responsible for committing.

    The staged store's metadata records the position of the last call, which is where the next batch resumes.
    """
    remaining_calls, call_summary = _get_commands_after_last_batch(store, commands)
    new_calls = _filter_unprocessed_commands(
        store, remaining_calls, _KIND_BY_OUTCOME_TABLE
    )
    if new_calls is not remaining_calls:
        call_summary = materialize(calls.summarize_calls(new_calls))
    # Skip pruning for the first batch: it is usually a full log that affects nearly every auction.
    active_auctions = (
        filter_affected_auctions(store.active_auctions, call_summary)
        if OUTCOMES in store.folders
        else store.active_auctions
    )
    campaign = apply_commands(
        new_calls,
        active_auctions,
        store.contending_bids,
        tables,
        settings or store.settings(),
        call_summary,
    )

    observation = Observation()
    last_position = F.max(position())
    outcomes = campaign.outcomes.observe(
        observation,
        last_position["ts"].cast("string").alias("ts"),
        last_position["seq"].alias("seq"),
    )
    staged_store = store.record_batch(OUTCOMES, batch, outcomes)
    if observation.get["ts"]:
        staged_store = staged_store.note(applied_through=observation.get)

    campaign = replace(
        campaign, stored_bids=store.bids, outcomes=staged_store.read_newest(OUTCOMES)
    )
    if check_history:
        rejected_requests = history.filter_customers_without_bids_as_of(
            _get_pending_history_requests(store, new_calls), campaign
        )
        staged_store = _record_history_rejections(
            staged_store, rejected_requests, _JOB_BY_OUTCOME_TABLE[OUTCOMES], batch
        )
    change_logs = {AUCTION_CHANGES: campaign.changes()} if log_changes else {}
    return staged_store.upsert_auctions(
        campaign.changed_auctions(), bids=campaign.new_bids(), **change_logs
    )


def read_recorded_outcomes(store: AuctionStore) -> DataFrame:
    """Return the union of all recorded outcomes, with each call's ``kind`` and the ``job`` that processed it."""
    outcome_dfs = [create_literal_df(store.spark, [], _RECORDED_OUTCOME_SCHEMA)]
    for table in _JOB_BY_OUTCOME_TABLE.keys() & store.folders.keys():
        df = store.read(table).withColumn("job", F.lit(_JOB_BY_OUTCOME_TABLE[table]))
        outcome_dfs.append(
            df
            if table == OUTCOMES
            else df.withColumn("kind", F.lit(_KIND_BY_OUTCOME_TABLE[table]))
        )
    if HISTORY_REJECTIONS in store.folders:
        outcome_dfs.append(store.read(HISTORY_REJECTIONS))
    return union_by_name(df.select(*outcome_dfs[0].columns) for df in outcome_dfs)


def get_feed_watermark(store: AuctionStore) -> datetime | None:
    """Return the time before which the store's live feed has processed every call, or None if it has no feed."""
    watermark = store.notes.get("complete_until")
    return datetime.fromisoformat(watermark) if watermark else None


def _prepare_store_for_batch(
    store: AuctionStore, commands: DataFrame, *kinds: str
) -> AuctionStore:
    """Run store maintenance before a batch. Raises if a call of ``kinds`` is at or after the live feed's watermark."""
    watermark = get_feed_watermark(store)
    call_past_watermark = (
        watermark
        and calls.filter_by_kind(commands, *kinds)
        .where(F.col("ts") >= at(watermark))
        .select("seq")
        .first()
    )
    if call_past_watermark:
        raise ValueError(
            f"call {call_past_watermark.seq} is ahead of the live feed, which is complete until {watermark}: queue it there"
        )
    return store.tidied()


def _get_pending_history_requests(
    store: AuctionStore, commands: DataFrame
) -> DataFrame:
    return _filter_unprocessed_commands(
        store,
        calls.requests(commands, codes.HISTORY, calls.IDENTITY_COLUMNS),
        [HISTORY_REJECTIONS],
    )


def _record_history_rejections(
    store: AuctionStore, requests: DataFrame, job: str, batch: str
) -> AuctionStore:
    rejections = history.to_rejection_outcomes(requests).withColumn("job", F.lit(job))
    return store.record_batch(HISTORY_REJECTIONS, f"{job} {batch}", rejections)


def _filter_unprocessed_commands(
    store: AuctionStore,
    commands: DataFrame,
    outcome_tables: Iterable[str] = (OUTCOMES, *_KIND_BY_OUTCOME_TABLE),
) -> DataFrame:
    """Return the calls with no outcome in ``outcome_tables``. Outcomes older than the earliest call are ignored."""
    processed_by_table = {
        table: store.read(table).select("seq", "ts")
        for table in outcome_tables
        if table in store.folders
    }
    if not processed_by_table:
        return commands
    observation = Observation()
    incoming_calls = materialize(
        commands.drop("remark").observe(
            observation, F.min("ts").cast("string").alias("earliest")
        )
    )
    earliest_ts = observation.get["earliest"]
    last_applied = store.notes.get("applied_through")
    # Filters on timestamp_ntz don't prune Parquet files, so use the last applied position to skip scanning OUTCOMES.
    if (
        earliest_ts
        and last_applied
        and datetime.fromisoformat(earliest_ts)
        > datetime.fromisoformat(last_applied["ts"])
    ):
        processed_by_table.pop(OUTCOMES, None)
    if not processed_by_table:
        return incoming_calls
    processed_seqs = (
        union_by_name(processed_by_table.values())
        .where(F.col("ts") >= F.lit(earliest_ts).cast("timestamp_ntz"))
        .select("seq")
    )
    # Count duplicates before the anti join: most batches have none, and the count shuffles only the seq column.
    duplicate_count = skew_aware_join(
        incoming_calls, processed_seqs, "seq", "left_semi"
    ).count()
    return (
        materialize(skew_aware_join(incoming_calls, processed_seqs, "seq", "left_anti"))
        if duplicate_count
        else incoming_calls
    )


def _get_commands_after_last_batch(
    store: AuctionStore, commands: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the calls after the store's last applied position, along with their materialized summary.

    Raises ``ValueError`` if a mutating call at or before that position was never processed.
    """
    last_applied = store.notes.get("applied_through")
    if not last_applied:
        return commands, materialize(calls.summarize_calls(commands))
    is_new = position() > log_position(
        at(datetime.fromisoformat(last_applied["ts"])),
        F.lit(last_applied["seq"]).cast("long"),
    )
    observation = Observation()
    call_summary = calls.summarize_calls(commands, [is_new.alias("is_new")])
    call_summary = materialize(
        call_summary.observe(observation, F.count_if(~F.col("is_new")).alias("earlier"))
    )
    earlier_calls = (
        calls.filter_by_kind(commands, *codes.MUTATING_KINDS)
        .where(~is_new)
        .select("seq", "ts")
    )
    late_call = (
        _filter_unprocessed_commands(store, earlier_calls).first()
        if observation.get["earlier"]
        else None
    )
    if late_call:
        raise ValueError(
            f"call {late_call.seq} belongs before {last_applied['ts']}, which the store has passed"
        )
    return commands.where(is_new), call_summary.where("is_new")
