"""Queries that run the load, initialization, snapshot and ingestion steps and report on the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.jobs import auction, ingest
from lotwise.operators import audits
from lotwise.operators.migration import LOADED
from lotwise.plans.joins import union_by_name
from lotwise.queries.trials import create_scratch_store
from lotwise.sources import store, tables
from lotwise.sources.schemas import RETAIL_SCHEMAS, STATE_SCHEMAS
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.tables import Tables


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the eight retail tables against their schemas and return row and null counts per column.

    Raises an error identifying any missing table, missing column or type that would require a lossy cast.
    """
    source_tables = tables.load_sources(spark, folder)
    return audits.profile_columns(
        {name: getattr(source_tables, name) for name in RETAIL_SCHEMAS}
    )


def init_state(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize default settings in a store seeded with the input auctions and bids, and return control totals."""
    state = store.init_state(
        spark, create_scratch_store(Tables(spark, folder), "auctions", "bids")
    )
    return audits.control_totals(state.auctions, state.bids, state.threshold)


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three auction tables from a state store and return row and null counts per column."""
    state = store.read_state(spark, create_scratch_store(Tables(spark, folder)))
    return audits.profile_columns(
        {name: getattr(state, name) for name in STATE_SCHEMAS}
    )


def snapshot_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three auction tables as one snapshot, read it back and return its control totals.

    The snapshot becomes visible to readers only after all three tables are written. Bids are partitioned and
    aggregated by day; auctions are aggregated by status. Invalid rows are copied unchanged, so the totals
    must match the input.
    """
    path = create_scratch_folder(spark, "snapshot")
    store.write_state(Tables(spark, folder), path)
    state = store.read_state(spark, path)
    return audits.control_totals(state.auctions, state.bids, state.threshold)


def migrate_auction_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate auctions and bids to a store that enforces constraints, and report each row as loaded or quarantined.

    A row is quarantined if it violates a status, foreign key or one-Active-auction-per-product constraint, or
    depends on a row that does.
    """
    state = auction.migrate_store(
        Tables(spark, folder), create_scratch_folder(spark, "store")
    )

    def get_migration_results(table_name: str, key_col: str) -> DataFrame:
        rows = union_by_name(
            [
                getattr(state, table_name),
                state.read(auction.QUARANTINE_TABLES[table_name]),
            ]
        ).fillna({"verdict": LOADED})
        return rows.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_col).alias("row_id"),
            "verdict",
        )

    return get_migration_results("auctions", "auction_id").union(
        get_migration_results("bids", "bid_id")
    )


def ingest_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the command log into daily partitions and a quarantine, and return each command's validation result.

    A command is quarantined if its kind is unknown or a required argument is missing. ``copies`` is the
    delivery count, and ``is_late`` flags commands that took more than ten minutes to arrive.
    """
    ingested_commands = ingest.ingest_commands(
        Tables(spark, folder).commands, create_scratch_folder(spark, "calls")
    )
    return ingested_commands.select("seq", "call_day", "verdict", "copies", "is_late")
