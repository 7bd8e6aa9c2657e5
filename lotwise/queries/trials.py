"""Helpers for dry runs against a folder of exported tables, without modifying it."""

from __future__ import annotations

from lotwise.operators.campaign import CampaignResult, apply_commands
from lotwise.settings import Settings
from lotwise.sources.schemas import STATE_SCHEMAS
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.store import init_state_from_tables
from lotwise.sources.tables import Tables


def create_scratch_store(tables: Tables, *table_names: str) -> str:
    """Create a scratch store seeded with the named state tables (all three by default) and return its path."""
    return init_state_from_tables(
        tables,
        create_scratch_folder(tables.spark, "store"),
        table_names or STATE_SCHEMAS,
    ).root


def dry_run_campaign(
    tables: Tables, settings: Settings | None = None
) -> CampaignResult:
    """Apply the command log to the input auctions and bids without committing the results."""
    return apply_commands(
        tables.commands,
        tables.auctions,
        tables.bids,
        tables,
        settings or tables.settings(),
    )
