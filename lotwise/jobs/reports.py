"""Jobs that publish derived tables to an output directory. A rerun overwrites a table rather than appending to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.jobs.auction import read_recorded_outcomes
from lotwise.operators import audits, clearance, monitoring, sales
from lotwise.operators.campaign import CampaignResult
from lotwise.plans.joins import union_by_name
from lotwise.settings import Settings
from lotwise.sources.snapshots import Snapshot, publish_table
from lotwise.sources.store import AuctionStore
from lotwise.sources.tables import Tables


def build_sales_fact(
    tables: Tables, output: str, country: str = sales.HOME_COUNTRY
) -> DataFrame:
    """Publish ``individual_sales``, partitioned by order month."""
    return publish_table(
        sales.individual_sales(tables, country),
        output,
        "individual_sales",
        filed_by="order_month",
    )


def settle_stock(
    inventory: DataFrame, auctions: DataFrame, bids: DataFrame, output: str
) -> DataFrame:
    """Publish ``stock``. It is recomputed from the inventory on every run, so no sale is deducted twice."""
    return publish_table(
        clearance.compute_stock_after_settlement(inventory, auctions, bids),
        output,
        "stock",
    )


def report_rejections(
    outcomes: DataFrame, settings: Settings, output: str
) -> DataFrame:
    """Publish ``rejections``."""
    return publish_table(
        monitoring.rejections(outcomes, settings), output, "rejections"
    )


def report_store_rejections(store: AuctionStore, output: str) -> DataFrame:
    """Publish ``rejections`` for an entire store: every rejected call and the job that rejected it."""
    return report_rejections(read_recorded_outcomes(store), store.settings(), output)


def record_auction_versions(campaign: CampaignResult, output: str) -> DataFrame:
    """Publish ``auction_versions``."""
    return publish_table(
        monitoring.auction_versions(campaign), output, "auction_versions"
    )


def audit_store(store: AuctionStore, tables: Tables, output: str) -> DataFrame:
    """Audit one store version and publish a findings table per audit. Returns the number of findings per audit."""
    auctions, bids = store.auctions, store.bids
    findings = {
        "row_violations": audits.row_violations(auctions, bids, store.threshold),
        "orphan_rows": audits.orphan_rows(auctions, bids, tables),
        "duplicate_keys": audits.duplicate_keys(auctions, bids),
        "repeated_bids": audits.repeated_bids(bids),
        "bid_rule_audit": audits.bid_rule_audit(
            bids, auctions, tables.product, store.settings()
        ),
        "winner_audit": audits.winner_audit(auctions, bids),
        "overlapping_auctions": audits.overlapping_auctions(auctions),
    }
    published = (
        Snapshot.latest(store.spark, output)
        .replace(findings)
        .note(store_version=store.version)
        .commit()
    )
    return union_by_name(
        published.read(name).agg(
            F.lit(name).alias("audit"), F.count("*").alias("findings")
        )
        for name in findings
    )
