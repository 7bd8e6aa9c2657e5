"""Queries for store site selection: the city recommendation, its variants and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs import reports
from lotwise.operators import markets, sales, siting
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.tables import Tables


def recommend_cities(
    spark: SparkSession,
    folder: str,
    country: str = sales.HOME_COUNTRY,
    cities: int = siting.NUM_RECOMMENDED_CITIES,
    stores: int = siting.NUM_PROTECTED_STORES,
) -> DataFrame:
    """Return the top cities by recent margin from individuals, excluding cities with a top reseller store.

    Margin is unit price minus standard cost over the last year of orders, ignoring quantity and discount. It is
    counted once for each of the buyer's address links. Cities are matched by exact name, regardless of state.
    """
    return siting.recommend_cities(Tables(spark, folder), cities, stores, country)


def recommend_cities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend two cities per country, selecting protected reseller stores separately for each country."""
    return siting.recommend_cities_by_country(Tables(spark, folder))


def recommend_cities_net_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend two sites by margin after quantity and discount, distinguishing same-name cities by state."""
    return siting.recommend_places_on_net_margin(Tables(spark, folder))


def recommend_cities_respelt(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend two cities after normalizing city names and dropping addresses without one.

    Without normalization, a city's margin is split across its spellings, and a top store excludes only one of them.
    """
    normalized_addresses = markets.normalize_address_cities(Tables(spark, folder))
    return siting.recommend_cities(Tables(spark, folder, address=normalized_addresses))


def siting_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended cities for varying protected store counts and sales window lengths."""
    return siting.analyze_siting_sensitivity(Tables(spark, folder))


def siting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities that would have been recommended at the end of each past quarter."""
    return siting.backtest_siting(Tables(spark, folder))


def city_margin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all US cities by margin from individuals, with a count of the top reseller stores that exclude each."""
    return siting.city_margin_ranking(Tables(spark, folder))


def greedy_store_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select five store sites, each maximizing incremental margin from customers not yet covered."""
    return siting.select_greedy_store_sites(Tables(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 US reseller stores by revenue, with their cities."""
    tables = Tables(spark, folder)
    return siting.get_protected_stores(tables, sales.count_city_links(tables)).select(
        "rank", "store_id", "city", "revenue"
    )


def individual_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish last year's US sales to individuals by order line and address, partitioned by month."""
    return reports.build_sales_fact(
        Tables(spark, folder), create_scratch_folder(spark, "reports")
    )


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-process, approved and shipped orders within one year of the latest order date."""
    return sales.filter_recent_orders(Tables(spark, folder).order_header)


def individual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return last year's US sales to individuals by order line and address."""
    return sales.individual_sales(Tables(spark, folder))


def store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return approved and shipped orders from US reseller stores by order and address."""
    return sales.get_store_sales(Tables(spark, folder))


def store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by US reseller store and city."""
    tables = Tables(spark, folder)
    return sales.store_revenue(
        tables.order_header, tables.customer_account, sales.count_city_links(tables)
    )


def city_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate last year's margin from individuals by US city."""
    tables = Tables(spark, folder)
    return sales.city_margin(tables, sales.count_city_links(tables))


def exclude_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin for each US city, excluding cities with a top reseller store."""
    tables = Tables(spark, folder)
    city_links = sales.count_city_links(tables)
    return siting.exclude_cities(
        sales.city_margin(tables, city_links),
        siting.get_protected_stores(tables, city_links),
    )
