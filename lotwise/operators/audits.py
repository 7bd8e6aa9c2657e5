"""Data integrity audits. Parquet enforces no constraints, so each one is checked by a query that returns violations."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import CENT, from_minor_units, money, total
from lotwise.functions.timestamps import truncate_to_day, log_end_position
from lotwise.operators import catalog, sales
from lotwise.operators.settlement import winning_bids
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import OrderedGroups, running_max
from lotwise.plans.ranges import range_join
from lotwise.settings import Settings
from lotwise.sources.schemas import STATE_SCHEMAS
from lotwise.sources.tables import Tables


def _explode_violations(checks: Mapping[str, Column]) -> Column:
    """Explode to one row per violation condition that is true, with the check's name in ``rule``."""
    names = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    return F.explode(F.array_compact(names)).alias("rule")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` of every column in the given tables, using one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts = (F.count(column).alias(column) for column in df.columns)
        counts = df.agg(F.count("*").alias("row_count"), *non_null_counts)
        return counts.unpivot("row_count", df.columns, "column_name", "filled").select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def state_summary(
    auctions: DataFrame, bids: DataFrame, threshold: DataFrame
) -> DataFrame:
    """Return the row counts of the three auction tables together with the settings."""
    tables_by_alias = {
        "auction_rows": auctions,
        "bid_rows": bids,
        "threshold_rows": threshold,
    }
    counts = (
        df.agg(F.count("*")).scalar().alias(name)
        for name, df in tables_by_alias.items()
    )
    return threshold.select(
        *counts, "min_increase", "max_price_ratio", "campaign_start", "campaign_end"
    )


def control_totals(
    auctions: DataFrame, bids: DataFrame, threshold: DataFrame
) -> DataFrame:
    """Return counts, sums and id ranges for reconciling a copy: auctions by status, bids by day, and the settings."""

    def compute_totals(
        table_name: str, df: DataFrame, group_key: Column, amount_col: str
    ) -> DataFrame:
        id_col = df.columns[0]
        totals = df.groupBy(group_key.alias("slice")).agg(
            F.count("*").alias("row_count"),
            total(amount_col).alias("amount_total"),
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
        )
        return totals.select(F.lit(table_name).alias("table_name"), "*").withColumn(
            "slice", F.col("slice").cast("string")
        )

    return union_by_name(
        [
            compute_totals("auctions", auctions, F.col("status"), "initial_bid_price"),
            compute_totals("bids", bids, truncate_to_day("bid_date"), "bid_amount"),
            compute_totals("threshold", threshold, F.lit("all"), "min_increase"),
        ]
    )


def row_violations(
    auctions: DataFrame, bids: DataFrame, threshold: DataFrame
) -> DataFrame:
    """Return one row per violation of a not-null, status, date or range constraint in the stored tables.

    A null in a required column is reported as ``NULL_<COLUMN>`` and does not also fail comparison checks.
    """
    status = F.col("status")
    has_end = F.col("end_date").isNotNull()
    cap_ratio = F.col("max_price_ratio")
    is_final = status.isin(codes.CLOSED, codes.CANCELLED)
    auction_checks = {
        "UNKNOWN_STATUS": ~status.isin(*codes.STATUSES),
        "EXPIRY_PRICE_UNPAIRED": F.col("expire_date").isNull()
        != F.col("initial_bid_price").isNull(),
        "EXPIRY_BEFORE_START": F.col("expire_date") < F.col("start_date"),
        "END_DATE_MISMATCH": ((status == codes.ACTIVE) & has_end)
        | (is_final & ~has_end),
        "WINNER_NOT_CLOSED": F.col("winner_bid").isNotNull() & (status != codes.CLOSED),
    }
    threshold_checks = {"RATIO_OUT_OF_RANGE": ~((cap_ratio > 0) & (cap_ratio <= 1))}

    def find_violations(
        table_name: str, df: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        schema = STATE_SCHEMAS[table_name]
        required_cols = [field.name for field in schema if not field.nullable]
        null_checks = {
            f"NULL_{column.upper()}": F.col(column).isNull() for column in required_cols
        }
        row_id = F.col(schema.names[0]).alias("row_id")
        return df.select(
            F.lit(table_name).alias("table_name"),
            row_id,
            _explode_violations({**null_checks, **checks}),
        )

    return union_by_name(
        [
            find_violations("auctions", auctions, auction_checks),
            find_violations("bids", bids, {}),
            find_violations("threshold", threshold, threshold_checks),
        ]
    )


def orphan_rows(auctions: DataFrame, bids: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per foreign key violation in the stored tables. Null keys are ignored."""

    def find_orphans(
        rule: str,
        child: DataFrame,
        foreign_key: str,
        parent: DataFrame,
        parent_key: str,
    ) -> DataFrame:
        references = child.where(F.col(foreign_key).isNotNull()).select(
            F.lit(rule).alias("rule"),
            F.col(child.columns[0]).alias("row_id"),
            F.col(foreign_key).alias("missing_id"),
        )
        return skew_aware_join(
            references,
            parent.select(F.col(parent_key).alias("missing_id")),
            "missing_id",
            "left_anti",
        )

    return union_by_name(
        [
            find_orphans(
                "AUCTION_PRODUCT", auctions, "product_id", tables.product, "product_id"
            ),
            find_orphans("AUCTION_WINNER", auctions, "winner_bid", bids, "bid_id"),
            find_orphans("BID_AUCTION", bids, "auction_id", auctions, "auction_id"),
            find_orphans(
                "BID_CUSTOMER",
                bids,
                "customer_id",
                tables.customer_account,
                "customer_id",
            ),
        ]
    )


def duplicate_keys(
    auctions: DataFrame, bids: DataFrame, commands: DataFrame | None = None
) -> DataFrame:
    """Return duplicate ids and products with more than one Active auction. Null keys are ignored."""

    def find_duplicates(rule: str, df: DataFrame, key: str) -> DataFrame:
        counts = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("row_count"))
        )
        duplicates = counts.where(F.col("row_count") > 1)
        return duplicates.select(
            F.lit(rule).alias("rule"), F.col(key).alias("key_value"), "row_count"
        )

    violations = [
        find_duplicates("AUCTION_ID", auctions, "auction_id"),
        find_duplicates("BID_ID", bids, "bid_id"),
        find_duplicates(
            "ACTIVE_PRODUCT",
            auctions.where(rules.has_status(codes.ACTIVE)),
            "product_id",
        ),
    ]
    if commands is not None:
        violations.append(find_duplicates("COMMAND_SEQ", commands, "seq"))
    return union_by_name(violations)


def repeated_bids(bids: DataFrame) -> DataFrame:
    """Find duplicate submissions, such as double clicks: the same auction, customer and amount under different ids."""
    bid_groups = bids.groupBy("auction_id", "customer_id", "bid_amount").agg(
        F.count("*").alias("copies"),
        F.min("bid_id").alias("lowest_bid_id"),
        F.min("bid_date").alias("first_at"),
        F.max("bid_date").alias("last_at"),
    )
    return bid_groups.where(F.col("copies") > 1)


def bid_rule_audit(
    bids: DataFrame, auctions: DataFrame, product: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row for each bidding rule that a stored bid violates.

    ``prior_high`` is the highest of the auction's earlier bids, valid or not. The cap is derived from the current
    list price and settings, so a later price cut can also produce violations.
    """
    groups = OrderedGroups.measure(bids, "auction_id", ["bid_date", "bid_id"])
    amount = F.col("bid_amount")
    date = F.col("bid_date")
    bids_with_prior_high = groups.scan(
        bids, prior_high=running_max(amount, inclusive=False)
    )
    auctions_with_caps = skew_aware_join(
        auctions, catalog.get_price_caps(product, settings), "product_id", "left"
    )
    checks = {
        "BELOW_OPENING": amount < F.col("initial_bid_price"),
        "BELOW_INCREMENT": amount < F.col("prior_high") + F.lit(settings.min_increase),
        "ABOVE_CAP": amount > F.col("cap_price"),
        "BEFORE_START": date < F.col("start_date"),
        "AFTER_END": date > F.least("expire_date", "end_date"),
    }
    joined = skew_aware_join(bids_with_prior_high, auctions_with_caps, "auction_id")
    return joined.select(
        "bid_id", _explode_violations(checks), "auction_id", "bid_amount", "prior_high"
    )


def winner_audit(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return Closed auctions whose recorded winner is not one of their highest bids.

    ``problem`` indicates whether the winning bid is missing, unknown, from another auction or too low. ``shortfall``
    is the revenue lost when it is too low. A winning bid that ties the highest amount is valid.
    """
    recorded_bids = bids.select(
        F.col("bid_id").alias("winner_bid"),
        F.col("auction_id").alias("bid_on"),
        F.col("bid_amount").alias("paid"),
    )
    problem = (
        F.when(
            F.col("winner_bid").isNull(),
            F.when(F.col("high_bid").isNotNull(), "NO_WINNER"),
        )
        .when(F.col("bid_on").isNull(), "UNKNOWN_BID")
        .when(F.col("bid_on") != F.col("auction_id"), "FOREIGN_BID")
        .when(F.col("paid") < F.col("high_bid"), "NOT_HIGHEST")
    )
    shortfall = F.when(
        F.col("bid_on") == F.col("auction_id"), money(F.col("high_bid") - F.col("paid"))
    )
    return (
        skew_aware_join(
            auctions.where(rules.has_status(codes.CLOSED)),
            recorded_bids,
            "winner_bid",
            "left",
        )
        .join(winning_bids(bids), "auction_id", "left")
        .select(
            "auction_id",
            problem.alias("problem"),
            "winner_bid",
            F.col("high_bid_id").alias("expected_bid"),
            shortfall.alias("shortfall"),
        )
        .where(F.col("problem").isNotNull())
    )


def overlapping_auctions(auctions: DataFrame) -> DataFrame:
    """Return all pairs of auctions for the same product whose time intervals overlap.

    An auction's interval runs from its start date to its end date. If the end date is null, the interval is
    open-ended for an Active auction and ends at expiry for any other. Two intervals overlap if and only if one starts
    inside the other, so a product that was listed many times in sequence produces no pairs.
    """
    max_ts = log_end_position()["ts"]
    end = F.coalesce(
        "end_date", F.when(~rules.has_status(codes.ACTIVE), F.col("expire_date"))
    )
    valid_auctions = auctions.where(F.col("product_id").isNotNull()).where(
        F.col("start_date") < F.coalesce(end, max_ts)
    )
    intervals = valid_auctions.select(
        "product_id",
        "auction_id",
        end.alias("end"),
        F.col("start_date").alias("range_start"),
        F.coalesce(end, max_ts).alias("range_end"),
    )
    starts = valid_auctions.select(
        "product_id",
        F.col("auction_id").alias("later_id"),
        end.alias("later_end"),
        F.col("start_date").alias("overlap_start"),
    )
    # Drop self-matches and deduplicate pairs with the same start time, which match in both directions.
    is_canonical_pair = (F.col("overlap_start") > F.col("range_start")) | (
        F.col("later_id") > F.col("auction_id")
    )
    pairs = range_join(intervals, starts, "product_id", "overlap_start").where(
        is_canonical_pair
    )
    return pairs.select(
        F.least("auction_id", "later_id").alias("first_auction_id"),
        F.greatest("auction_id", "later_id").alias("second_auction_id"),
        "product_id",
        "overlap_start",
        F.least("end", "later_end").alias("overlap_end"),
    )


def audit_order_totals(
    order_header: DataFrame, order_detail: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return orders whose ``sub_total`` differs from the sum of their discounted lines by more than ``tolerance``.

    The site selection report ranks stores by subtotals and cities by line totals, so these orders contribute
    different amounts to the two rankings. An order without lines has a ``line_total`` of zero.
    """
    line_totals = order_detail.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count"),
        from_minor_units(F.sum(F.col("order_qty") * sales.discounted_price())).alias(
            "line_total"
        ),
    )
    return (
        order_header.select("sales_order_id", "customer_id", "sub_total")
        .join(line_totals, "sales_order_id", "left")
        .fillna(0, ["line_count", "line_total"])
        .withColumn("difference", F.col("sub_total") - F.col("line_total"))
        .where(F.abs("difference") > F.lit(tolerance))
    )
