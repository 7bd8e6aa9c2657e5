"""Streaming aggregations that accept arbitrarily late data. Each micro-batch upserts the keys it affects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import total
from lotwise.operators import sales
from lotwise.operators.settlement import bid_rank, unpack_leading_bid
from lotwise.plans.joins import top_n_per_group
from lotwise.plans.narrowing import filter_by_keys
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import Tables
from lotwise.streaming.base import StreamJob


class HighBids(StreamJob):
    """Tracks the high bid and leader of every Active auction from a bid feed. Read them with :meth:`result`.

    Each batch appends the updated totals of affected auctions to ``bid_totals``, regardless of status. The Active
    filter is applied at read time, so auctions that are closed or created between batches are reported correctly.
    """

    result_table = "bid_totals"
    joined_tables = ("auctions",)
    output_mode = "update"

    def stream(self) -> DataFrame:
        return (
            self.read_feed("bids")
            .groupBy("auction_id")
            .agg(
                F.count("*").alias("bid_count"),
                F.max("bid_date").alias("last_bid_date"),
                F.max(bid_rank()).alias("best"),
            )
        )

    def tidy(self, snapshot: Snapshot) -> Snapshot:
        return snapshot.compact(self.result_table, _get_latest_totals)

    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        updates = batch_df.select(
            "auction_id", "bid_count", "last_bid_date", *unpack_leading_bid("best")
        )
        return snapshot.append({self.result_table: updates})

    def result(self) -> DataFrame:
        """Return one row per currently Active auction with at least one bid."""
        self.tables.refresh()
        active_auctions = self.tables.auctions.where(
            rules.has_status(codes.ACTIVE)
        ).select("auction_id", "product_id")
        return _get_latest_totals(active_auctions.join(super().result(), "auction_id"))


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest row per auction, which is the one with the highest ``bid_count``."""
    return top_n_per_group(totals, ["auction_id"], [F.desc("bid_count")], 1).drop(
        "rank"
    )


@dataclass(frozen=True)
class CityMargin(StreamJob):
    """Aggregates individual customers' margin by city and year from an order line feed into ``city_margin``.

    The output table is the only state, so each micro-batch runs as a regular batch query and adaptive query
    execution (AQE) can split joins skewed by a hot product or customer. AQE is disabled in stateful streams.
    """

    country: str = sales.HOME_COUNTRY

    result_table = "city_margin"
    joined_tables = sales.LINE_CONTEXT_TABLES

    def stream(self) -> DataFrame:
        return self.read_feed("order_detail").select(
            "sales_order_id", "product_id", "order_qty", "unit_price"
        )

    def store(self, batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        tables = self._context_of(batch_df)
        lines = sales.build_margin_lines(batch_df, tables.order_header, tables)
        city_links = sales.count_non_null_city_links(tables, self.country)
        margins = sales.aggregate_margin_by_city(
            lines, city_links, ["order_year"]
        ).drop("units")
        if self.result_table in snapshot.folders:
            margins = snapshot.read(self.result_table).unionByName(margins)
        merged = margins.groupBy("city", "order_year").agg(
            F.sum("line_count").alias("line_count"), total("margin").alias("margin")
        )
        return snapshot.replace({self.result_table: merged})

    def _context_of(self, lines: DataFrame) -> Tables:
        """Filter orders, products, accounts and addresses to those referenced by ``lines`` to keep joins small."""
        tables = self.tables
        order_year = F.year("order_date").alias("order_year")
        orders = sales.filter_orders_by_status(tables.order_header).select(
            "sales_order_id", "customer_id", order_year
        )
        orders = materialize(filter_by_keys(orders, lines.select("sales_order_id")))
        accounts = materialize(
            filter_by_keys(tables.customer_account, orders.select("customer_id"))
        )
        person_ids = accounts.select(F.col("person_id").alias("business_entity_id"))
        address_links = materialize(filter_by_keys(tables.entity_address, person_ids))
        return Tables(
            self.spark,
            tables.folder,
            order_header=orders,
            product=filter_by_keys(tables.product, lines.select("product_id")),
            customer_account=accounts,
            entity_address=address_links,
            address=filter_by_keys(tables.address, address_links.select("address_id")),
            state_province=tables.state_province,
        )
