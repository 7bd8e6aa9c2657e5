"""Streaming jobs that process calls in event-time order.

Spark's keyed state would send a hot product or customer key to a single task. These jobs store their state in
tables instead, and run the batch operators on each event-time interval once the watermark has passed it.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import at
from lotwise.jobs.auction import OUTCOMES, stage_campaign, get_feed_watermark
from lotwise.operators import visits
from lotwise.operators.calls import filter_by_kind
from lotwise.operators.campaign import CALL_COLUMNS, CAMPAIGN_TABLES
from lotwise.plans.narrowing import filter_by_keys
from lotwise.settings import Settings
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.store import PENDING_CALLS_TABLE, AuctionStore, read_state
from lotwise.streaming.base import CallStreamJob

_MIN_TIMESTAMP = datetime(1000, 1, 1)


class OrderedCallJob(CallStreamJob):
    """Buffers incoming calls until the watermark passes them, then processes them with :meth:`advance`.

    The snapshot metadata records the watermark (``complete_until``) and the number of rows dropped as late
    (``dropped_calls``).
    """

    columns: ClassVar[tuple[str, ...]]

    @property
    def lookback(self) -> timedelta:
        """How long calls are retained after their interval has been processed."""
        return timedelta(0)

    @abstractmethod
    def wanted(self) -> Column:
        """Return a predicate that selects the calls relevant to this job."""

    @abstractmethod
    def advance(
        self, calls: DataFrame, start: datetime, end: datetime, staged: Snapshot
    ) -> Snapshot:
        """Process the ``ts`` interval ``[start, end)``. Redelivered calls have not been deduplicated yet."""

    def stream(self) -> DataFrame:
        # Flag calls instead of filtering them, because irrelevant calls still advance the watermark.
        return self.read_calls().select(
            *self.columns, "received_at", self.wanted().alias("wanted")
        )

    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        start = _parse_timestamp(snapshot.notes.get("complete_until"))
        staged, last_arrival = self._hold(batch_df, snapshot, start)
        end = max(start, last_arrival - rules.ALLOWED_DELAY)
        in_range = (F.col("ts") >= at(start - self.lookback)) & (F.col("ts") < at(end))
        staged = self.advance(
            staged.read(PENDING_CALLS_TABLE).where(in_range), start, end, staged
        )
        return self._release(staged, end - self.lookback).note(
            complete_until=end.isoformat()
        )

    def _hold(
        self, batch_df: DataFrame, snapshot: Snapshot, start: datetime
    ) -> tuple[Snapshot, datetime]:
        """Buffer the batch's relevant, on-time calls. Return the staged snapshot and the latest arrival time."""
        is_eligible = F.col("wanted") & ~rules.is_late() & (F.col("ts") >= at(start))
        metrics = Observation()
        observed = batch_df.observe(
            metrics,
            F.max("received_at").cast("string").alias("last_arrival"),
            F.max(F.when(is_eligible, F.col("ts"))).cast("string").alias("last_ts"),
            F.count_if(F.col("wanted") & ~is_eligible).alias("dropped"),
        )
        staged = snapshot.append(
            {PENDING_CALLS_TABLE: observed.where(is_eligible).select(*self.columns)}
        )
        staged = staged.note(
            last_ts={
                **staged.notes.get("last_ts", {}),
                staged.folders[PENDING_CALLS_TABLE][-1]: metrics.get["last_ts"],
            },
            dropped_calls=staged.notes.get("dropped_calls", 0) + metrics.get["dropped"],
        )
        return staged, _parse_timestamp(metrics.get["last_arrival"])

    @staticmethod
    def _release(staged: Snapshot, cutoff: datetime) -> Snapshot:
        """Evict pending-call directories whose calls are all earlier than ``cutoff``."""
        retained = {
            folder: ts
            for folder, ts in staged.notes["last_ts"].items()
            if ts and _parse_timestamp(ts) >= cutoff
        }
        return staged.keep(PENDING_CALLS_TABLE, list(retained)).note(last_ts=retained)


@dataclass(frozen=True)
class LiveAuction(OrderedCallJob):
    """Applies the live call log to the auction store at ``output``.

    Each interval atomically commits its ``outcomes``, its ``auction_changes`` and the store's auctions and bids.
    The store's settings are reloaded for every interval, unless ``settings`` overrides them.
    """

    settings: Settings | None = None

    result_table = OUTCOMES
    joined_tables = CAMPAIGN_TABLES
    snapshot_type = AuctionStore
    columns = (*CALL_COLUMNS, "expire_date")

    def stream(self) -> DataFrame:
        # Fail at startup, rather than on the first batch, if the store is missing or its settings are invalid.
        read_state(self.spark, self.output).settings()
        return super().stream()

    def wanted(self) -> Column:
        return F.col("kind").isin(*codes.MUTATING_KINDS)

    def tidy(self, snapshot: AuctionStore) -> AuctionStore:
        return snapshot.tidied()

    def advance(
        self, calls: DataFrame, start: datetime, end: datetime, staged: AuctionStore
    ) -> AuctionStore:
        return stage_campaign(
            staged,
            calls,
            self.tables,
            f"live until {end}",
            self.settings,
            log_changes=True,
        )


def enqueue_calls(path: str, commands: DataFrame, batch_id: str) -> None:
    """Add manual calls to the live auction's buffer so that they are processed in event-time order.

    The calls must not be earlier than the feed watermark. Enqueuing is idempotent per ``batch_id``.
    """
    store = read_state(commands.sparkSession, path)
    if store.has_batch(PENDING_CALLS_TABLE, batch_id):
        return
    calls = filter_by_kind(commands, *codes.MUTATING_KINDS).select(*LiveAuction.columns)
    watermark = get_feed_watermark(store)
    min_ts, max_ts = calls.agg(F.min("ts"), F.max("ts").cast("string")).first()
    if watermark is None or (min_ts and min_ts < watermark):
        raise ValueError(
            "only calls that are ahead of a store's live feed can be queued"
        )
    staged = store.append({PENDING_CALLS_TABLE: calls}).finish_batch(
        PENDING_CALLS_TABLE, batch_id
    )
    staged.note(
        last_ts={
            **staged.notes["last_ts"],
            staged.folders[PENDING_CALLS_TABLE][-1]: max_ts,
        }
    ).commit()


@dataclass(frozen=True)
class BidderSessions(OrderedCallJob):
    """Sessionizes each customer's bid and history calls into the ``sessions`` table.

    A session is emitted after ``gap`` of inactivity. Open sessions are stored in the ``activity`` table.
    """

    gap: timedelta = visits.SESSION_GAP

    result_table = "sessions"
    columns = ("seq", "ts", "kind", "customer_id", "product_id")

    def wanted(self) -> Column:
        return (
            F.col("kind").isin(codes.BID, codes.HISTORY)
            & F.col("customer_id").isNotNull()
        )

    def advance(
        self, calls: DataFrame, start: datetime, end: datetime, staged: Snapshot
    ) -> Snapshot:
        open_sessions = None
        if "activity" in staged.folders:
            open_sessions = visits.filter_sessions_active_since(
                staged.read("activity"), start - self.gap
            )
        staged = staged.replace(
            {"activity": visits.sessionize_calls(calls, open_sessions, self.gap)}
        )
        sessions = visits.summarize_sessions(staged.read("activity"))
        return staged.append(
            {
                self.result_table: sessions.where(
                    F.col("session_end") < at(end - self.gap)
                )
            }
        )


@dataclass(frozen=True)
class ListingResponse(OrderedCallJob):
    """Writes the bid activity following each listing request to the ``listing_response`` table.

    A request is emitted once its response window (``within``) has elapsed, even if it received no bids.
    """

    within: timedelta = visits.RESPONSE_TIME

    result_table = "listing_response"
    columns = ("seq", "ts", "kind", "product_id")

    @property
    def lookback(self) -> timedelta:
        return self.within

    def wanted(self) -> Column:
        return (
            F.col("kind").isin(codes.ADD, codes.BID) & F.col("product_id").isNotNull()
        )

    def advance(
        self, calls: DataFrame, start: datetime, end: datetime, staged: Snapshot
    ) -> Snapshot:
        is_due = (F.col("ts") > at(start - self.within)) & (
            F.col("ts") <= at(end - self.within)
        )
        listings = filter_by_kind(calls, codes.ADD).where(is_due)
        bids = filter_by_keys(
            filter_by_kind(calls, codes.BID), listings.select("product_id")
        )
        return staged.append(
            {self.result_table: visits.listing_response(listings, bids, self.within)}
        )


def _parse_timestamp(value: str | None) -> datetime:
    return datetime.fromisoformat(value) if value else _MIN_TIMESTAMP
