"""Retail sales by location: shared transformations for the siting reports.

A sale counts once per link between its buyer and an address, and cities match by exact name across
states. Reports pre-aggregate sales and address links per buyer and then multiply the two, which avoids join
fan-out for buyers with many orders and many addresses. The aggregates have no hot keys, so they use plain
joins, which can reuse the aggregation's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.money import to_minor_units, money, total
from lotwise.functions.timestamps import truncate_to_day
from lotwise.plans.joins import skew_aware_join
from lotwise.sources.tables import Tables

# Order statuses. Demand is in process, approved or shipped; firm revenue is approved or shipped.
DEMAND_STATUSES = (1, 2, 5)
FIRM_STATUSES = (2, 5)
HOME_COUNTRY = "US"
# Tables used to enrich an order line with its date, cost and locations.
LINE_CONTEXT_TABLES = (
    "order_header",
    "product",
    "customer_account",
    "entity_address",
    "address",
    "state_province",
)


def latest_order_date(order_header: DataFrame) -> Column:
    """Return the latest order date across all statuses and countries, which anchors the lookback windows."""
    return order_header.agg(F.max("order_date")).scalar()


def subtract_years(timestamp: Column, years: int) -> Column:
    """Subtract calendar years from a timestamp, preserving the day and time of day."""
    return timestamp - F.make_ym_interval(F.lit(years))


def is_recent(order_header: DataFrame, years: int = 1) -> Column:
    """Return whether an order falls within ``years`` years of the latest order date."""
    return (
        F.col("order_date")
        >= order_header.agg(subtract_years(F.max("order_date"), years)).scalar()
    )


def filter_orders_by_status(
    order_header: DataFrame, statuses: Sequence[int] = DEMAND_STATUSES
) -> DataFrame:
    """Return the orders with one of the given statuses."""
    return order_header.where(F.col("status").isin(*statuses))


def filter_recent_orders(
    order_header: DataFrame, years: int = 1, statuses: Sequence[int] = DEMAND_STATUSES
) -> DataFrame:
    """Return the orders with one of the given statuses placed within ``years`` years of the latest order date."""
    return filter_orders_by_status(order_header, statuses).where(
        is_recent(order_header, years)
    )


def discounted_price() -> Column:
    """Return an order line's exact unit price after discount, in ten-thousandths."""
    return F.col("unit_price") * to_minor_units(1 - F.col("unit_price_discount"))


def payer_entity_id() -> Column:
    """Return the ID of the business entity that pays for an account: its store, falling back to its person."""
    return F.coalesce("store_id", "person_id")


def with_buyer(
    df: DataFrame, customer_account: DataFrame, entity_column: str
) -> DataFrame:
    """Add the customer's ``person_id`` or ``store_id`` as ``business_entity_id``, dropping rows without one."""
    buyers = customer_account.select(
        "customer_id", F.col(entity_column).alias("business_entity_id")
    )
    return skew_aware_join(
        df, buyers.where(F.col("business_entity_id").isNotNull()), "customer_id"
    )


def build_margin_lines(
    order_detail: DataFrame, orders: DataFrame, tables: Tables
) -> DataFrame:
    """Return the lines of ``orders`` placed by individuals, with the order columns, person ID and ``margin``.

    An individual is any customer whose account has a person, with or without a store. Products with a
    sell-end date are excluded. The margin is per unit at the undiscounted price, regardless of quantity.
    """
    costs = tables.product.where(F.col("sell_end_date").isNull()).select(
        "product_id", "standard_cost"
    )
    order_lines = skew_aware_join(
        order_detail,
        with_buyer(orders, tables.customer_account, "person_id"),
        "sales_order_id",
    )
    return skew_aware_join(order_lines, costs, "product_id").withColumn(
        "margin", F.col("unit_price") - F.col("standard_cost")
    )


def get_addresses_in_country(
    tables: Tables, country: str | None = HOME_COUNTRY
) -> DataFrame:
    """Return the addresses in a known state of ``country``, or of any country if it is None."""
    states = tables.state_province.select("state_province_id", "country_region_code")
    if country is not None:
        states = states.where(F.col("country_region_code") == country)
    return skew_aware_join(
        tables.address.select("address_id", "city", "state_province_id"),
        states,
        "state_province_id",
    )


def get_address_links(tables: Tables, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Return one row per link from a person or store to an address in ``country``."""
    return skew_aware_join(
        tables.entity_address, get_addresses_in_country(tables, country), "address_id"
    )


def count_city_links(
    tables: Tables, country: str | None = HOME_COUNTRY, place: Sequence[str] = ("city",)
) -> DataFrame:
    """Count address ``links`` per person or store and ``place`` columns."""
    return (
        get_address_links(tables, country)
        .groupBy("business_entity_id", *place)
        .agg(F.count("*").alias("links"))
    )


def aggregate_margin_by_person(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`build_margin_lines` into ``margin``, ``units`` and ``line_count`` per person and ``by``."""
    return lines.groupBy("business_entity_id", *by).agg(
        F.sum("margin").alias("margin"),
        F.sum("order_qty").alias("units"),
        F.count("*").alias("line_count"),
    )


def aggregate_margin_by_city(
    lines: DataFrame, links: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum :func:`aggregate_margin_by_person` per :func:`count_city_links` location and ``by``, once per link."""
    return sum_linked_margins(
        aggregate_margin_by_person(lines, by).join(links, "business_entity_id"),
        [*_get_place_columns(links), *by],
    )


def sum_linked_margins(linked_margins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum :func:`aggregate_margin_by_person` rows joined to :func:`count_city_links`, weighted by link count."""
    return linked_margins.groupBy(*by).agg(
        total(F.col("margin") * F.col("links")).alias("margin"),
        F.sum(F.col("units") * F.col("links")).alias("units"),
        F.sum(F.col("line_count") * F.col("links")).alias("line_count"),
    )


def count_non_null_city_links(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Return :func:`count_city_links` without null cities."""
    return count_city_links(tables, country).where(F.col("city").isNotNull())


def get_recent_margin_lines(tables: Tables, years: int = 1) -> DataFrame:
    """Apply :func:`build_margin_lines` to the orders from :func:`filter_recent_orders`."""
    return build_margin_lines(
        tables.order_detail, filter_recent_orders(tables.order_header, years), tables
    )


def city_margin(tables: Tables, links: DataFrame, years: int = 1) -> DataFrame:
    """Compute the ``total_gross_margin`` of recent sales to individuals for each location in ``links``."""
    margins = aggregate_margin_by_city(get_recent_margin_lines(tables, years), links)
    return margins.drop("units", "line_count").withColumnRenamed(
        "margin", "total_gross_margin"
    )


def store_revenue(
    orders: DataFrame,
    customer_account: DataFrame,
    links: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``revenue`` of firm ``orders`` per reseller store, location and ``by``, weighted by link count."""
    revenue_by_store = (
        with_buyer(
            filter_orders_by_status(orders, FIRM_STATUSES), customer_account, "store_id"
        )
        .groupBy("business_entity_id", *by)
        .agg(F.sum("sub_total").alias("revenue"))
    )
    return revenue_by_store.join(links, "business_entity_id").select(
        F.col("business_entity_id").alias("store_id"),
        *_get_place_columns(links),
        *by,
        (F.col("revenue") * F.col("links")).alias("revenue"),
    )


def individual_sales(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Return recent sales to individuals, one row per order line and address link."""
    return skew_aware_join(
        get_recent_margin_lines(tables),
        get_address_links(tables, country),
        "business_entity_id",
    ).select(
        "order_detail_id",
        "address_id",
        "address_type",
        "sales_order_id",
        "customer_id",
        "product_id",
        F.trunc(truncate_to_day("order_date"), "month").alias("order_month"),
        "state_province_id",
        "city",
        money(F.col("margin")).alias("margin"),
    )


def get_store_sales(
    tables: Tables, country: str = HOME_COUNTRY, statuses: Sequence[int] = FIRM_STATUSES
) -> DataFrame:
    """Return all-time sales to reseller stores, one row per order and address link."""
    store_orders = with_buyer(
        filter_orders_by_status(tables.order_header, statuses),
        tables.customer_account,
        "store_id",
    )
    return skew_aware_join(
        store_orders, get_address_links(tables, country), "business_entity_id"
    ).select(
        "sales_order_id",
        "address_id",
        "address_type",
        F.col("business_entity_id").alias("store_id"),
        "city",
        "sub_total",
    )


def _get_place_columns(links: DataFrame) -> list[str]:
    return [
        name for name in links.columns if name not in ("business_entity_id", "links")
    ]
