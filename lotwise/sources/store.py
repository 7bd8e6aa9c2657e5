"""The auction store: ``auctions``, ``bids`` and ``threshold``, committed together atomically.

An auction changes at most twice: when it is listed and when it ends. Both changes are appended, and the ended row
supersedes the Active row with the same id. Bids are also append-only, so a batch writes only what it changes.

To keep batch reads from growing with the store's history, the store maintains a digest of the Active auctions and
their leading bids. The current state is that digest merged with the few delta folders appended since.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import truncate_to_day
from lotwise.operators.settlement import (
    filter_bids_on_active_auctions,
    standings_to_bids,
    winning_bids,
)
from lotwise.plans.joins import union_by_name
from lotwise.settings import Settings
from lotwise.sources.schemas import AUCTIONS, BIDS, STATE_SCHEMAS, THRESHOLD
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import Tables, create_literal_df

# Commands buffered by a streaming job. The job releases these folders itself, so compaction skips them.
PENDING_CALLS_TABLE = "waiting_calls"

_DIGEST_TABLES = {"auctions": "active_digest", "bids": "leader_digest"}
# Number of delta folders in a table that triggers a digest refresh, and number of completed batch ids to retain.
_DIGEST_INTERVAL = 16
_MAX_TRACKED_BATCHES = 100


class AuctionStore(Snapshot):
    """A snapshot of the auction tables and the batches applied to them."""

    @property
    def auctions(self) -> DataFrame:
        """The latest record for each auction."""
        df = self.read("auctions").select(*AUCTIONS.names)
        if len(self.folders["auctions"]) == 1:
            return df
        return df.where(~F.col("status").eqNullSafe(codes.ACTIVE)).unionByName(
            self.active_auctions
        )

    @property
    def active_auctions(self) -> DataFrame:
        """The Active auctions, which are the only ones a batch can update."""
        digest_df, delta_df = self._digest_and_added("auctions")
        is_active = rules.has_status(codes.ACTIVE)
        if delta_df is None:
            return digest_df.where(is_active).select(*AUCTIONS.names)
        listed_df = digest_df.unionByName(delta_df).where(is_active)
        return listed_df.join(
            delta_df.where(~is_active), "auction_id", "left_anti"
        ).select(*AUCTIONS.names)

    @property
    def bids(self) -> DataFrame:
        """All stored bids."""
        return self.read("bids").select(*BIDS.names)

    @property
    def contending_bids(self) -> DataFrame:
        """A superset of the leading bids on all Active auctions. Rows from the digest have no ``bid_date``."""
        return union_by_name(
            df for df in self._digest_and_added("bids") if df is not None
        )

    @property
    def threshold(self) -> DataFrame:
        """The settings table."""
        return self.read("threshold")

    def settings(self) -> Settings:
        """Read the settings from the single-row ``threshold`` table."""
        return Settings.read(self.threshold)

    def with_settings(self, settings: Settings) -> Self:
        """Stage a replacement of ``threshold`` with the given settings."""
        return self.replace({"threshold": _build_threshold_df(self.spark, settings)})

    def with_rows(
        self, auctions: DataFrame, bids: DataFrame, **extra_tables: DataFrame
    ) -> Self:
        """Stage a full replacement of the given tables. Bids are partitioned by ``bid_day`` if it is present."""
        partition_cols = {"bids": "bid_day"} if "bid_day" in bids.columns else None
        return self.replace(
            {"auctions": auctions, "bids": bids, **extra_tables}, partition_cols
        ).note(digest_covers={})

    def upsert_auctions(self, updates_df: DataFrame, **extra_tables: DataFrame) -> Self:
        """Stage an upsert of newly listed or ended auctions, along with appends to any extra tables."""
        return self.append(
            {"auctions": updates_df.select(*AUCTIONS.names), **extra_tables}
        )

    def tidied(self) -> Self:
        """Stage table compaction and refresh the digest if it is stale. Jobs call this before making changes."""
        staged = self
        for table in self.folders.keys() - {*_DIGEST_TABLES, PENDING_CALLS_TABLE}:
            staged = staged.compact(table)
        digest_offsets = self.notes.get("digest_covers", {})
        max_delta_count = max(
            len(self.folders.get(table, ())) - digest_offsets.get(table, 1)
            for table in _DIGEST_TABLES
        )
        if "bids" not in self.folders or max_delta_count < (
            _DIGEST_INTERVAL if digest_offsets else 1
        ):
            return staged
        active_df = self.active_auctions
        leading_bids_df = standings_to_bids(
            winning_bids(
                filter_bids_on_active_auctions(self.contending_bids, active_df)
            )
        )
        staged = staged.replace(
            {
                _DIGEST_TABLES["auctions"]: active_df,
                _DIGEST_TABLES["bids"]: leading_bids_df,
            }
        )
        staged = staged.compact("auctions").compact("bids")
        return staged.note(
            digest_covers={
                table: len(staged.folders[table]) for table in _DIGEST_TABLES
            }
        )

    def has_batch(self, table: str, batch_id: str) -> bool:
        """Return whether ``batch_id`` is among the recently completed batches for ``table``."""
        return f"{table}:{batch_id}" in self.notes.get("batches", [])

    def record_batch(self, table: str, batch_id: str, outcomes: DataFrame) -> Self:
        """Stage an append of ``outcomes`` to ``table``, tagged with the batch id, and mark the batch as completed."""
        return self.append(
            {table: outcomes.withColumn("batch", F.lit(batch_id))}
        ).finish_batch(table, batch_id)

    def finish_batch(self, table: str, batch_id: str) -> Self:
        """Stage a batch's completion marker. Once the marker is evicted, a replay runs but finds no new commands."""
        return self.note(
            batches=[*self.notes.get("batches", []), f"{table}:{batch_id}"][
                -_MAX_TRACKED_BATCHES:
            ]
        )

    def batch_outcomes(self, table: str, batch_id: str) -> DataFrame:
        """Read the outcomes recorded by a completed batch."""
        return self.read(table).where(F.col("batch") == batch_id).drop("batch")

    def _digest_and_added(self, table: str) -> tuple[DataFrame, DataFrame | None]:
        """Return a table's digest (or its first folder if it has none) and the rows appended since, if any."""
        digest_offset = self.notes.get("digest_covers", {}).get(table)
        digest_df = (
            self.read(_DIGEST_TABLES[table])
            if digest_offset
            else self.read(table, self.folders.get(table, [])[:1])
        )
        delta_folders = self.folders[table][digest_offset or 1 :]
        return digest_df, self.read(table, delta_folders) if delta_folders else None


def init_state(
    spark: SparkSession, path: str, settings: Settings | None = None
) -> AuctionStore:
    """Create any missing state tables: empty auctions and bids, and the given or default settings.

    This is idempotent: existing rows and settings are preserved, so it is safe to rerun, even after a failed install.
    """
    store = AuctionStore.latest(spark, path)
    initial_tables = {
        "auctions": create_literal_df(spark, [], AUCTIONS),
        "bids": create_literal_df(spark, [], BIDS),
        "threshold": _build_threshold_df(spark, settings or Settings()),
    }
    missing_tables = {
        name: df for name, df in initial_tables.items() if name not in store.folders
    }
    return store.append(missing_tables).commit() if missing_tables else store


def read_state(spark: SparkSession, path: str) -> AuctionStore:
    """Load the latest committed version of the store."""
    store = AuctionStore.latest(spark, path)
    if not store.version:
        raise LookupError(f"there is no auction store at {path}")
    return store


def init_state_from_tables(
    tables: Tables, path: str, table_names: Iterable[str] = tuple(STATE_SCHEMAS)
) -> AuctionStore:
    """Initialize a store from exported tables without copying them. Existing tables are left unchanged."""
    store = staged = AuctionStore.latest(tables.spark, path)
    for name in table_names:
        if name not in store.folders:
            staged = staged.adopt(name, tables.path(name), STATE_SCHEMAS[name])
    return store if staged is store else staged.commit()


def write_state(state: AuctionStore | Tables, path: str) -> AuctionStore:
    """Copy the three state tables to ``path`` as a self-contained snapshot, with bids partitioned by day.

    Writing to the store's own path compacts each of the three into a single folder.
    """
    bids_with_day_df = state.bids.withColumn("bid_day", truncate_to_day("bid_date"))
    store = AuctionStore.latest(state.spark, path)
    return store.with_rows(
        state.auctions, bids_with_day_df, threshold=state.threshold
    ).commit()


def _build_threshold_df(spark: SparkSession, settings: Settings) -> DataFrame:
    return create_literal_df(
        spark, [tuple(getattr(settings, name) for name in THRESHOLD.names)], THRESHOLD
    )
