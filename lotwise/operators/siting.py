"""Store site selection: find cities with high margin from individuals and no major reseller to compete with.

A city's margin comes from the last year's sales to individuals with an address there. Cities in the top (store,
city) pairs by all-time reseller revenue are protected, meaning excluded from recommendations. Ties are broken by
ascending store ID and city name, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.money import from_minor_units, to_minor_units, total
from lotwise.functions.timestamps import month_number, month_start
from lotwise.operators import sales
from lotwise.operators.sales import HOME_COUNTRY
from lotwise.plans.joins import skew_aware_join, top_n_per_group
from lotwise.plans.ordered import OrderedGroups, running_sum
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables, create_literal_df

# Number of cities to recommend, and number of top (store, city) pairs whose cities are excluded.
NUM_RECOMMENDED_CITIES = 2
NUM_PROTECTED_STORES = 30


def top_stores(
    revenue: DataFrame,
    n: int = NUM_PROTECTED_STORES,
    by: Sequence[str] = (),
    place: Sequence[str] = ("city",),
) -> DataFrame:
    """Return the top ``n`` (store, place) pairs by revenue in each ``by`` group, with their ``rank``."""
    return top_n_per_group(revenue, by, [F.desc("revenue"), "store_id", *place], n)


def exclude_cities(
    df: DataFrame, excluded: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows whose city appears in ``excluded`` for the same ``by`` group, with SQL ``NOT IN`` semantics.

    A row with a null city is kept only if its group has no exclusions, and a null city in ``excluded`` drops
    every row in the group.
    """
    city = F.col("city")
    excluded_city = F.col("_city")
    if not by:
        return df.where(~city.isin(excluded.select("city")))
    renamed = excluded.select(
        *(F.col(name).alias(f"_{name}") for name in (*by, "city"))
    )
    group_conditions = [F.col(name) == F.col(f"_{name}") for name in by]
    equal_or_null = (city == excluded_city) | city.isNull() | excluded_city.isNull()
    return df.join(renamed, [*group_conditions, equal_or_null], "left_anti")


def _rank_cities_by_margin(margins: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    return top_n_per_group(margins, by, [F.desc("total_gross_margin"), "city"], n)


def _shortlist_cities(
    margins: DataFrame, k: int, n_stores: int, by: Sequence[str]
) -> DataFrame:
    """Keep the cities that can reach the top ``k``, allowing for one exclusion per store plus the null city."""
    return _rank_cities_by_margin(margins, k + n_stores + 1, by).drop("rank")


def _select_top_open_cities(
    margins: DataFrame,
    revenue: DataFrame,
    k: int,
    n_stores: int,
    by: Sequence[str] = (),
) -> DataFrame:
    eligible_cities = exclude_cities(
        _shortlist_cities(margins, k, n_stores, by),
        top_stores(revenue, n_stores, by),
        by,
    )
    return _rank_cities_by_margin(eligible_cities, k, by).select(
        *by, "rank", "city", "total_gross_margin"
    )


def get_protected_stores(
    tables: Tables, links: DataFrame, n_stores: int = NUM_PROTECTED_STORES
) -> DataFrame:
    """Return the :func:`top_stores` by all-time revenue."""
    return top_stores(
        sales.store_revenue(tables.order_header, tables.customer_account, links),
        n_stores,
    )


def recommend_cities(
    tables: Tables,
    k: int = NUM_RECOMMENDED_CITIES,
    n_stores: int = NUM_PROTECTED_STORES,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the top ``k`` cities by recent margin from individuals, excluding those of the top reseller stores.

    A store with addresses in several cities can appear several times in the top ``n_stores``, and several stores
    can share a city, so fewer than ``n_stores`` cities may be excluded.
    """
    links = sales.count_city_links(tables, country)
    revenue = sales.store_revenue(tables.order_header, tables.customer_account, links)
    return _select_top_open_cities(
        sales.city_margin(tables, links), revenue, k, n_stores
    ).drop("rank")


def recommend_cities_by_country(
    tables: Tables,
    k: int = NUM_RECOMMENDED_CITIES,
    n_stores: int = NUM_PROTECTED_STORES,
) -> DataFrame:
    """Compute :func:`recommend_cities` for every country in one pass. Exclusions apply within each country."""
    by = ["country_region_code"]
    links = sales.count_city_links(tables, None, [*by, "city"])
    revenue = sales.store_revenue(tables.order_header, tables.customer_account, links)
    return _select_top_open_cities(
        sales.city_margin(tables, links), revenue, k, n_stores, by
    )


def recommend_places_on_net_margin(
    tables: Tables,
    k: int = NUM_RECOMMENDED_CITIES,
    n_stores: int = NUM_PROTECTED_STORES,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Recommend (state, city) pairs by net margin, applying quantity and discount and counting a sale once per pair.

    This removes the three simplifications in :func:`recommend_cities` to show whether they affect its result.
    """
    place = ["state_province_id", "city"]
    links = (
        sales.count_city_links(tables, country, place)
        .where(F.col("city").isNotNull())
        .withColumn("links", F.lit(1))
    )
    revenue = sales.store_revenue(tables.order_header, tables.customer_account, links)
    net_margin = F.col("order_qty") * (
        sales.discounted_price() - to_minor_units(F.col("standard_cost"))
    )
    lines = sales.get_recent_margin_lines(tables).withColumn("margin", net_margin)
    return (
        sales.aggregate_margin_by_city(lines, links)
        .join(top_stores(revenue, n_stores, place=place), place, "left_anti")
        .select(*place, from_minor_units(F.col("margin")).alias("net_margin"))
        .orderBy(F.desc("net_margin"), *place)
        .limit(k)
    )


def analyze_siting_sensitivity(
    tables: Tables,
    store_counts: Sequence[int] = (0, 10, 30, 100, 300),
    year_counts: Sequence[int] = (1, 2),
    k: int = NUM_RECOMMENDED_CITIES,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute :func:`recommend_cities` for every protected store count and lookback window in one pass.

    Each order is labelled with the shortest window that contains it, so only city totals are replicated per
    parameter combination.
    """
    links = sales.count_city_links(tables, country)
    shortest_window = F.coalesce(
        *(
            F.when(sales.is_recent(tables.order_header, n), n)
            for n in sorted(year_counts)
        )
    )
    orders = sales.filter_recent_orders(
        tables.order_header, max(year_counts)
    ).withColumn("shortest", shortest_window)
    lines = sales.build_margin_lines(tables.order_detail, orders, tables)
    margins = (
        sales.aggregate_margin_by_city(lines, links, ["shortest"])
        .withColumn("years", F.explode(F.lit(sorted(set(year_counts)))))
        .where(F.col("years") >= F.col("shortest"))
        .groupBy("years", "city")
        .agg(total("margin").alias("total_gross_margin"))
    )
    exploded_counts = F.explode(F.lit(sorted(set(store_counts))))
    protected_stores = get_protected_stores(
        tables, links, max(store_counts)
    ).withColumn("n_stores", exploded_counts)
    excluded = protected_stores.where(F.col("rank") <= F.col("n_stores"))
    candidates = _shortlist_cities(margins, k, max(store_counts), ["years"]).withColumn(
        "n_stores", exploded_counts
    )
    top_cities = _rank_cities_by_margin(
        exclude_cities(candidates, excluded, ["n_stores"]), k, ["n_stores", "years"]
    )
    return top_cities.select("n_stores", "years", "rank", "city", "total_gross_margin")


def backtest_siting(
    tables: Tables,
    k: int = NUM_RECOMMENDED_CITIES,
    n_stores: int = NUM_PROTECTED_STORES,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute :func:`recommend_cities` as of the end of each quarter that has an order.

    The cutoff and top stores are recomputed per quarter; statuses, products and addresses use current values. Sales
    are aggregated by quarter once, and only those aggregates are replicated to the quarters they contribute to.
    """
    orders = tables.order_header.withColumn(
        "quarter", F.floor(month_number(F.col("order_date")) / 3)
    )
    quarters = materialize(
        orders.groupBy("quarter").agg(
            sales.subtract_years(F.max("order_date"), 1).alias("cutoff")
        )
    )
    links = sales.count_city_links(tables, country)
    margins = _compute_trailing_margins(orders, quarters, links, tables)
    revenue = _compute_cumulative_revenue(orders, quarters, links, tables)
    top_cities = _select_top_open_cities(margins, revenue, k, n_stores, ["quarter"])
    return top_cities.select(
        month_start(F.col("quarter") * 3).alias("quarter_start"),
        "rank",
        "city",
        "total_gross_margin",
    )


def _compute_trailing_margins(
    orders: DataFrame, quarters: DataFrame, links: DataFrame, tables: Tables
) -> DataFrame:
    """Compute each city's trailing one-year margin as of each quarter's last order.

    An order counts in its own quarter and the next three, and in the fourth if it is on or after that one's cutoff.
    """
    next_year_cutoffs = quarters.withColumn("quarter", F.col("quarter") - 4)
    last_quarter = F.col("quarter") + F.when(
        F.col("order_date") >= F.col("cutoff"), 4
    ).otherwise(3)
    demand_orders = skew_aware_join(
        sales.filter_orders_by_status(orders), next_year_cutoffs, "quarter", "left"
    ).withColumn("until", last_quarter)
    lines = sales.build_margin_lines(tables.order_detail, demand_orders, tables)
    margins = _expand_to_quarters(
        sales.aggregate_margin_by_city(lines, links, ["quarter", "until"]), quarters
    )
    return margins.groupBy("quarter", "city").agg(
        total("margin").alias("total_gross_margin")
    )


def _compute_cumulative_revenue(
    orders: DataFrame, quarters: DataFrame, links: DataFrame, tables: Tables
) -> DataFrame:
    """Compute cumulative revenue per (store, city) pair and quarter. Window partitions hold one row per quarter."""
    window_spec = Window.partitionBy("store_id", "city").orderBy("quarter")
    valid_until = F.coalesce(
        F.lead("quarter").over(window_spec) - 1, quarters.agg(F.max("quarter")).scalar()
    )
    revenue = sales.store_revenue(
        orders, tables.customer_account, links, ["quarter"]
    ).withColumns({"revenue": F.sum("revenue").over(window_spec), "until": valid_until})
    return _expand_to_quarters(revenue, quarters)


def _expand_to_quarters(df: DataFrame, quarters: DataFrame) -> DataFrame:
    """Explode each row over the range ``quarter`` through ``until``, keeping only values in ``quarters``."""
    exploded = df.withColumn("quarter", F.explode(F.sequence("quarter", "until")))
    return skew_aware_join(exploded, quarters, "quarter", "left_semi")


def city_margin_ranking(
    tables: Tables, n_stores: int = NUM_PROTECTED_STORES, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return every non-null city with its margin, rank (shared by ties) and number of top stores."""
    links = sales.count_city_links(tables, country)
    person_margins = (
        sales.aggregate_margin_by_person(
            sales.get_recent_margin_lines(tables), ["customer_id"]
        )
        .groupBy("business_entity_id")
        .agg(
            F.sum("margin").alias("margin"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("buyers"),
        )
    )
    city_margins = materialize(
        links.where(F.col("city").isNotNull())
        .join(person_margins, "business_entity_id")
        .groupBy("city")
        .agg(
            total(F.col("margin") * F.col("links")).alias("total_gross_margin"),
            F.sum(F.col("line_count") * F.col("links")).alias("line_count"),
            F.sum("buyers").alias("buyers"),
        )
        .withColumn("all", F.lit(0))
    )
    groups = OrderedGroups.measure(city_margins, "all", ["total_gross_margin"])
    ranked = groups.scan(city_margins, not_above=running_sum(F.lit(1)))
    top_store_counts = (
        get_protected_stores(tables, links, n_stores).groupBy("city").count()
    )
    return ranked.join(top_store_counts, "city", "left").select(
        "city",
        "total_gross_margin",
        "line_count",
        "buyers",
        (F.lit(groups.row_count + 1) - F.col("not_above")).alias("margin_rank"),
        F.coalesce("count", F.lit(0)).alias("top_store_count"),
    )


def select_greedy_store_sites(
    tables: Tables,
    max_sites: int = 5,
    n_stores: int = NUM_PROTECTED_STORES,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Build a rollout plan by greedily selecting the city that adds the most margin from people not yet covered.

    A city covers everyone with an address in it. The coverage table is materialized once; each iteration then
    runs one aggregation over it and collects only the top row to the driver.
    """
    links = sales.count_city_links(tables, country)
    person_margins = sales.aggregate_margin_by_person(
        sales.get_recent_margin_lines(tables)
    )
    # Broadcast the protected stores (at most n_stores rows) to avoid shuffling the links by city.
    protected_stores = F.broadcast(get_protected_stores(tables, links, n_stores))
    candidates = links.where(F.col("city").isNotNull()).join(
        protected_stores, "city", "left_anti"
    )
    coverage = materialize(
        candidates.join(person_margins, "business_entity_id").select(
            "business_entity_id", "city", "margin"
        )
    )

    selected_sites = []
    for _ in range(max_sites):
        covered = coverage.where(
            F.col("city").isin([site.city for site in selected_sites])
        )
        best_site = (
            skew_aware_join(
                coverage,
                covered.select("business_entity_id"),
                "business_entity_id",
                "left_anti",
            )
            .groupBy("city")
            .agg(
                F.count("*").alias("new_people"), total("margin").alias("added_margin")
            )
            .orderBy(F.desc("added_margin"), "city")
            .first()
        )
        if best_site is None:
            break
        selected_sites.append(best_site)
    plan_rows = [(rank, *site) for rank, site in enumerate(selected_sites, start=1)]
    return create_literal_df(
        tables.spark,
        plan_rows,
        "pick int, city string, new_people bigint, added_margin decimal(38,4)",
    )
