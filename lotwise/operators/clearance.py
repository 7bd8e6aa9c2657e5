"""Reports on auction clearance performance and remaining stock."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import MONEY_TOTAL, money, ratio, total
from lotwise.functions.timestamps import truncate_to_hour
from lotwise.operators import catalog, sales
from lotwise.operators.settlement import (
    bid_rank,
    get_closed_auctions,
    get_sold_auctions,
)
from lotwise.plans.joins import skew_aware_join, rollup_level, union_by_name
from lotwise.plans.ordered import OrderedGroups, running_sum, with_running_aggregates
from lotwise.plans.ranges import compute_range_totals
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables


def find_slow_moving_stock(tables: Tables) -> DataFrame:
    """Return eligible products whose clearance stock exceeds a year's demand, with the cost of the excess.

    ``units_sold`` covers the last year of orders across all customers. ``last_sold`` covers the full order
    history.
    """
    orders = sales.filter_orders_by_status(tables.order_header).withColumn(
        "is_recent", sales.is_recent(tables.order_header)
    )
    demand = (
        skew_aware_join(tables.order_detail, orders, "sales_order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("is_recent"), F.col("order_qty"))).alias("units_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )
    excess_units = F.col("stock") - F.col("units_sold")
    excess_cost = (
        (excess_units * F.col("standard_cost")).cast(MONEY_TOTAL).alias("excess_cost")
    )
    return (
        catalog.get_eligible_products(tables.product, tables.inventory)
        .join(demand, "product_id", "left")
        .fillna({"units_sold": 0})
        .where(excess_units > 0)
        .select("product_id", "stock", "units_sold", excess_cost, "last_sold")
    )


def compute_stock_after_settlement(
    inventory: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Subtract one unit per sold auction from each product's clearance stock and compare with its Active auctions.

    ``is_short`` flags products with fewer remaining units than Active auctions, which cannot all be fulfilled.
    """
    stock_movements = [
        catalog.compute_stock_on_hand(inventory),
        get_sold_auctions(auctions, bids).select("product_id", F.lit(1).alias("sold")),
        auctions.where(rules.has_status(codes.ACTIVE)).select(
            "product_id", F.lit(1).alias("reserved")
        ),
    ]
    stock_before = F.coalesce(F.sum("stock"), F.lit(0))
    stock_after = stock_before - F.count("sold")
    return (
        union_by_name(stock_movements)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            stock_before.alias("stock_before"),
            F.count("sold").alias("units_sold"),
            stock_after.alias("stock_after"),
            F.count("reserved").alias("units_reserved"),
            (stock_after < F.count("reserved")).alias("is_short"),
        )
    )


def runner_up_offers(
    inventory: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Offer each product's unsold units to its top losing bidders, priced at each bidder's highest bid.

    Remaining units are the clearance stock minus one per sold auction. Customers who already won the product
    are excluded. ``rank`` orders the rest by amount descending, then by bid id.
    """
    closed_auctions = auctions.where(rules.has_status(codes.CLOSED)).where(
        F.col("product_id").isNotNull()
    )
    win_count = F.col("wins")
    bidders = materialize(
        skew_aware_join(bids, closed_auctions, "auction_id")
        .groupBy("product_id", "customer_id")
        .agg(
            F.max(bid_rank()).alias("best"),
            F.count_if(rules.is_winning_bid()).alias("wins"),
        )
        .select(
            "product_id",
            "customer_id",
            "wins",
            "best.bid_id",
            F.col("best.bid_amount").alias("offer_price"),
        )
    )
    stock_deductions = bidders.where(win_count > 0).select(
        "product_id", (-win_count).alias("stock")
    )
    remaining_stock = (
        union_by_name([catalog.compute_stock_on_hand(inventory), stock_deductions])
        .groupBy("product_id")
        .agg(F.sum("stock").alias("units_left"))
        .where(F.col("units_left") > 0)
    )
    losing_bidders = bidders.where(win_count == 0).withColumn(
        "highest_first", -F.col("offer_price")
    )
    groups = OrderedGroups.measure(
        losing_bidders, "product_id", ["highest_first", "bid_id"]
    )
    ranked = groups.scan(
        skew_aware_join(losing_bidders, remaining_stock, "product_id"),
        rank=running_sum(F.lit(1)),
    )
    offers = ranked.where(F.col("rank") <= F.col("units_left"))
    return offers.select("product_id", "customer_id", "rank", "bid_id", "offer_price")


def build_clearance_rollup(
    auctions: DataFrame, bids: DataFrame, product: DataFrame
) -> DataFrame:
    """Roll up sell-through, revenue, margin and markdown by category and make flag, by category, and overall.

    Only Closed auctions of known products are included. Margin is the winning price minus standard cost, and
    markdown is the list price minus the winning price.
    """
    winning_price = F.col("winning_price")
    measures = {
        "auction_count": F.count("*"),
        "sold_count": F.count(winning_price),
        "sell_through": ratio(F.count(winning_price), F.count("*")),
        "revenue": total(winning_price),
        "margin": total(winning_price - F.col("standard_cost")),
        "markdown": total(F.col("list_price") - winning_price),
    }
    return (
        skew_aware_join(get_closed_auctions(auctions, bids), product, "product_id")
        .rollup("category", "make_flag")
        .agg(
            rollup_level("detail", "category"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("level", "category", "make_flag", *measures)
    )


def auction_vs_retail_price(
    auctions: DataFrame,
    bids: DataFrame,
    tables: Tables,
    lookback: timedelta = timedelta(days=90),
) -> DataFrame:
    """Compare each auction's winning price with the product's mean retail price before the auction.

    The mean covers order lines in the ``lookback`` period before the auction starts, ignoring quantity and
    discount. ``price_ratio`` is null if there are no such lines or the mean is zero.
    """
    sold_auctions = get_sold_auctions(auctions, bids).where(
        F.col("product_id").isNotNull()
    )
    lookback_ranges = sold_auctions.select(
        "auction_id",
        "product_id",
        "winning_price",
        (F.col("start_date") - F.lit(lookback)).alias("range_start"),
        F.col("start_date").alias("range_end"),
    )
    min_order_date = auctions.agg(F.min("start_date") - F.lit(lookback)).scalar()
    orders = sales.filter_orders_by_status(tables.order_header).where(
        F.col("order_date") >= min_order_date
    )
    retail_totals = (
        skew_aware_join(tables.order_detail, orders, "sales_order_id")
        .groupBy("product_id", "order_date")
        .agg(F.count("*").alias("retail_lines"), F.sum("unit_price").alias("prices"))
    )
    range_totals = compute_range_totals(
        lookback_ranges,
        retail_totals,
        "product_id",
        "order_date",
        ["retail_lines", "prices"],
    )
    mean_price = ratio(F.col("prices"), F.col("retail_lines"))
    return range_totals.select(
        "auction_id",
        "product_id",
        "winning_price",
        "retail_lines",
        mean_price.alias("mean_retail_price"),
        ratio(F.col("winning_price"), mean_price).alias("price_ratio"),
    )


def relisting_runs(auctions: DataFrame) -> DataFrame:
    """Group each product's Closed auctions into consecutive runs, each ending at a sale or at the last auction.

    Any recorded winner counts as a sale here. ``opening_change`` is the run's last opening price minus its
    first.
    """
    closed_auctions = auctions.where(rules.has_status(codes.CLOSED)).where(
        F.col("product_id").isNotNull()
    )
    is_sold = F.col("winner_bid").isNotNull()
    groups = OrderedGroups.measure(
        closed_auctions, "product_id", ["start_date", "auction_id"]
    )
    with_prior_sales = groups.scan(
        closed_auctions,
        earlier_sales=running_sum(is_sold.cast("long"), inclusive=False),
    )
    listing = F.struct("start_date", "auction_id", "expire_date", "initial_bid_price")
    first_listing = F.min(listing)
    last_listing = F.max(listing)
    return with_prior_sales.groupBy(
        "product_id", (F.coalesce("earlier_sales", F.lit(0)) + 1).alias("run_no")
    ).agg(
        F.count("*").alias("listings"),
        F.bool_or(is_sold).alias("sold"),
        first_listing["start_date"].alias("first_start"),
        last_listing["expire_date"].alias("last_expiry"),
        money(
            last_listing["initial_bid_price"] - first_listing["initial_bid_price"]
        ).alias("opening_change"),
    )


def open_auctions_by_hour(auctions: DataFrame) -> DataFrame:
    """Count the auctions opened, stopped and still open for each hour in which one opens or stops.

    An auction stops at the earlier of its expiry and end date. Each produces two events, regardless of duration.
    """
    intervals = auctions.withColumn("stop", F.least("expire_date", "end_date")).where(
        F.col("stop") > F.col("start_date")
    )
    events = F.array(
        F.struct(
            truncate_to_hour("start_date").alias("hour_start"),
            F.lit(True).alias("opens"),
        ),
        F.struct(
            truncate_to_hour("stop").alias("hour_start"), F.lit(False).alias("opens")
        ),
    )
    hourly_counts = (
        intervals.select(F.inline(events))
        .groupBy("hour_start")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("stopped"),
        )
    )
    return with_running_aggregates(
        hourly_counts,
        ["hour_start"],
        open_after=running_sum(F.col("opened") - F.col("stopped")),
    )
