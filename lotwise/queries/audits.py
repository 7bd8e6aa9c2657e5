"""Data quality audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import audits
from lotwise.sources.tables import Tables


def row_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows that violate a required-column, status, date or range constraint."""
    tables = Tables(spark, folder)
    return audits.row_violations(tables.auctions, tables.bids, tables.threshold)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows that violate one of the four foreign key constraints."""
    tables = Tables(spark, folder)
    return audits.orphan_rows(tables.auctions, tables.bids, tables)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate auction ids, bid ids and call sequence numbers, and products with multiple Active auctions."""
    tables = Tables(spark, folder)
    return audits.duplicate_keys(tables.auctions, tables.bids, tables.commands)


def repeated_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate bids with the same auction, customer and amount, such as those caused by double clicks."""
    return audits.repeated_bids(Tables(spark, folder).bids)


def bid_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored bids that violate the bidding rules, as caused by race conditions or later price changes."""
    tables = Tables(spark, folder)
    return audits.bid_rule_audit(
        tables.bids, tables.auctions, tables.product, tables.settings()
    )


def winner_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return Closed auctions whose recorded winner does not match a highest bid. Run this before invoicing."""
    tables = Tables(spark, folder)
    return audits.winner_audit(tables.auctions, tables.bids)


def overlapping_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every case where two auctions of the same product overlap in time."""
    return audits.overlapping_auctions(Tables(spark, folder).auctions)


def order_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose subtotal differs from the sum of their line items by more than a cent."""
    tables = Tables(spark, folder)
    return audits.audit_order_totals(tables.order_header, tables.order_detail)
