"""Supporting analyses for the store siting report: coverage, assortments, trends, channels and city names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.money import MONEY_TOTAL, total
from lotwise.functions.text import normalize_name
from lotwise.functions.timestamps import month_number, month_start
from lotwise.operators import sales
from lotwise.operators.sales import HOME_COUNTRY
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.fanout import spread_join
from lotwise.plans.joins import skew_aware_join, rollup_level, top_n_per_group
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables


def compute_order_coverage(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Summarize all orders by why they are excluded from the siting margin, or by how often they are counted.

    Each order is assigned the first matching reason, so the rows reconcile to the total across all orders.
    """
    link_counts = sales.count_city_links(tables, country, place=()).withColumnRenamed(
        "business_entity_id", "person_id"
    )
    accounts = skew_aware_join(
        tables.customer_account, link_counts, "person_id", "left"
    ).withColumn("known", F.lit(True))
    current_products = tables.product.where(F.col("sell_end_date").isNull()).select(
        "product_id"
    )
    orders_with_lines = skew_aware_join(
        tables.order_detail, current_products, "product_id", "left_semi"
    )
    orders_with_lines = orders_with_lines.select(
        "sales_order_id", F.lit(True).alias("has_line")
    ).distinct()
    reason = (
        F.when(~F.col("status").isin(*sales.DEMAND_STATUSES), "STATUS")
        .when(~sales.is_recent(tables.order_header), "TOO_OLD")
        .when(F.col("known").isNull(), "UNKNOWN_CUSTOMER")
        .when(F.col("person_id").isNull(), "NO_PERSON")
        .when(F.col("links").isNull(), f"NO_{country}_ADDRESS")
        .when(F.col("has_line").isNull(), "NO_LINE")
        .when(F.col("links") == 1, "COUNTED_ONCE")
        .otherwise("COUNTED_REPEATEDLY")
    )
    return (
        skew_aware_join(tables.order_header, accounts, "customer_id", "left")
        .join(orders_with_lines, "sales_order_id", "left")
        .withColumn("reason", reason)
        .groupBy("reason")
        .agg(F.count("*").alias("order_count"), total("sub_total").alias("sub_total"))
    )


def city_assortment(
    tables: Tables, top_n: int = 5, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return each city's top products by recent margin, as the suggested assortment for a new store.

    One person can have many products and many cities, so the join fan-out is distributed across tasks.
    """
    person_margins, city_links = run_concurrently(
        tables.spark,
        lambda: materialize(
            sales.aggregate_margin_by_person(
                sales.get_recent_margin_lines(tables), ["product_id"]
            )
        ),
        lambda: materialize(sales.count_non_null_city_links(tables, country)),
    )
    city_margins = sales.sum_linked_margins(
        spread_join(person_margins, city_links, "business_entity_id"),
        ["city", "product_id"],
    )
    top_products = top_n_per_group(
        city_margins, ["city"], [F.desc("margin"), "product_id"], top_n
    )
    return top_products.select("city", "rank", "product_id", "margin", "units")


def _compute_monthly_margins(
    tables: Tables, orders: DataFrame, country: str
) -> DataFrame:
    margin_lines = sales.build_margin_lines(
        tables.order_detail, sales.filter_orders_by_status(orders), tables
    )
    city_links = sales.count_non_null_city_links(tables, country)
    return sales.aggregate_margin_by_city(margin_lines, city_links, ["month"])


def compute_city_margin_trend(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Compute each city's monthly margin since its first sale, with the trailing 12-month total and year-ago value.

    Months without sales are zero-filled through the month of the latest order. ``year_ago`` is null during a
    city's first year. Each window partition holds only one row per month.
    """
    orders = tables.order_header.withColumn("month", month_number(F.col("order_date")))
    city_window = Window.partitionBy("city").orderBy("month")
    last_month = month_number(sales.latest_order_date(tables.order_header))
    filled_margins = (
        _compute_monthly_margins(tables, orders, country)
        .withColumn(
            "until", F.coalesce(F.lead("month").over(city_window) - 1, last_month)
        )
        .select(
            "city",
            "margin",
            F.posexplode(F.sequence("month", "until")).alias("months_idle", "month"),
        )
        .withColumn(
            "margin", F.when(F.col("months_idle") == 0, F.col("margin")).otherwise(0)
        )
    )
    return filled_margins.select(
        "city",
        month_start(F.col("month")).alias("order_month"),
        "margin",
        F.sum("margin")
        .over(city_window.rowsBetween(-11, 0))
        .cast(MONEY_TOTAL)
        .alias("trailing_year"),
        F.lag("margin", 12).over(city_window).alias("year_ago"),
    )


def forecast_city_margin(
    tables: Tables,
    history_months: int = 24,
    horizon_months: int = 12,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Forecast each city's margin by extrapolating a least-squares linear trend over its last complete months.

    All cities share the same month indices, so the fit reduces to two sums and months without sales need no rows.
    """
    month = F.col("month")
    months_ago = month_number(
        sales.latest_order_date(tables.order_header)
    ) - month_number(F.col("order_date"))
    orders = tables.order_header.withColumn("month", history_months + 1 - months_ago)
    mean_month = (history_months + 1) / 2
    sum_squared_deviations = history_months * (history_months**2 - 1) / 12
    slope = F.sum(F.col("margin") * (2 * month - history_months - 1)).cast("double") / (
        2 * sum_squared_deviations
    )
    mean_margin = F.sum("margin").cast("double") / history_months
    horizon_offset = history_months + (horizon_months + 1) / 2 - mean_month
    return (
        _compute_monthly_margins(
            tables, orders.where(month.between(1, history_months)), country
        )
        .groupBy("city")
        .agg(
            total(F.when(month > history_months - 12, F.col("margin"))).alias(
                "last_year_margin"
            ),
            slope.alias("monthly_trend"),
            (horizon_months * (mean_margin + slope * horizon_offset)).alias(
                "forecast_margin"
            ),
        )
    )


def build_channel_revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up firm-order revenue from resellers and individuals by state, by country, and overall.

    Each order is counted once, in the state of its buyer's lowest address id. The buyer is the store if there is one.
    """
    is_store = F.col("is_store")
    buyers = tables.customer_account.select(
        "customer_id",
        sales.payer_entity_id().alias("business_entity_id"),
        F.col("store_id").isNotNull().alias("is_store"),
    )
    buyer_totals = (
        skew_aware_join(
            sales.filter_orders_by_status(tables.order_header, sales.FIRM_STATUSES),
            buyers,
            "customer_id",
        )
        .groupBy("business_entity_id", "is_store")
        .agg(F.count("*").alias("orders"), F.sum("sub_total").alias("revenue"))
    )
    region_columns = ("country_region_code", "state_province_id")
    primary_addresses = (
        sales.get_address_links(tables, None)
        .groupBy("business_entity_id")
        .agg(F.min(F.struct("address_id", *region_columns)).alias("home"))
        .select("business_entity_id", "home.*")
    )
    measures = {
        "order_count": F.sum("orders"),
        "store_revenue": total(F.when(is_store, F.col("revenue"))),
        "individual_revenue": total(F.when(~is_store, F.col("revenue"))),
        "stores": F.count_if(is_store),
        "individuals": F.count_if(~is_store),
    }
    return (
        buyer_totals.join(primary_addresses, "business_entity_id")
        .rollup(*region_columns)
        .agg(
            rollup_level("state", "country"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("level", *region_columns, *measures)
    )


def find_city_name_conflicts(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Find city names that distort the siting report because they have multiple spellings or occur in multiple states.

    Spellings are grouped if they differ only in case, leading or trailing spaces, or Unicode normalization form.
    ``usual_spelling`` is the one with the most addresses.
    """
    city_stats = (
        _count_city_spellings(tables, country)
        .groupBy("folded_city")
        .agg(
            F.count_distinct("city").alias("spellings"),
            F.count_distinct("state_province_id").alias("states"),
            F.sum("count").alias("addresses"),
            _canonical_spelling(),
        )
    )
    return city_stats.where((F.col("spellings") > 1) | (F.col("states") > 1))


def normalize_address_cities(tables: Tables, country: str = HOME_COUNTRY) -> DataFrame:
    """Return the addresses whose city name occurs in ``country``, with ``city`` set to its canonical spelling."""
    spellings = materialize(_count_city_spellings(tables, country))
    canonical_spellings = spellings.groupBy("folded_city").agg(_canonical_spelling())
    spelling_lookup = (
        spellings.select("city", "folded_city")
        .distinct()
        .join(canonical_spellings, "folded_city")
    )
    normalized_addresses = tables.address.join(spelling_lookup, "city").withColumn(
        "city", F.col("usual_spelling")
    )
    return normalized_addresses.select(*tables.address.columns)


def _count_city_spellings(tables: Tables, country: str) -> DataFrame:
    """Count addresses per city spelling and state, with the spelling's total across all states as ``uses``."""
    addresses_with_city = sales.get_addresses_in_country(tables, country).where(
        F.trim("city") != ""
    )
    spelling_counts = addresses_with_city.groupBy("city", "state_province_id").count()
    # Each window partition holds one row per state, regardless of how many addresses the city has.
    spelling_total = F.sum("count").over(Window.partitionBy("city"))
    return spelling_counts.withColumns(
        {"uses": spelling_total, "folded_city": normalize_name(F.col("city"))}
    )


def _canonical_spelling() -> Column:
    return F.min(F.struct(-F.col("uses"), "city"))["city"].alias("usual_spelling")
