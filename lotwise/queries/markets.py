"""Market analysis queries that support store site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import markets
from lotwise.sources.tables import Tables


def siting_order_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the siting margin with all orders, reporting exclusions by reason and double-counted orders."""
    return markets.compute_order_coverage(Tables(spark, folder))


def city_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products in each US city by margin over the last year."""
    return markets.city_assortment(Tables(spark, folder))


def city_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly margin from individuals per US city, with trailing 12-month and prior-year values."""
    return markets.compute_city_margin_trend(Tables(spark, folder))


def forecast_city_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next year's margin from individuals per US city using the linear trend of the last two years."""
    return markets.forecast_city_margin(Tables(spark, folder))


def channel_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up reseller and individual revenue by state and country to show potential channel conflict."""
    return markets.build_channel_revenue_rollup(Tables(spark, folder))


def city_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return US city names that have multiple spellings or appear in multiple states."""
    return markets.find_city_name_conflicts(Tables(spark, folder))
