"""Find products that are frequently ordered together with clearance products.

Counting co-occurrences is quadratic in order size, so bulk orders are handled separately. Products that appear in
exactly the same bulk orders form one group (the ``kind`` column), and only groups are paired for those orders, with
the join distributed across all tasks. Every order is counted by one of the two paths, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators import catalog, sales
from lotwise.plans.fanout import spread_join
from lotwise.plans.joins import skew_aware_join, union_by_name, top_n_per_group
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables


def find_clearance_bundles(
    tables: Tables, top_n: int = 3, min_orders: int = 2, bulk_size: int = 200
) -> DataFrame:
    """Return each eligible product's ``top_n`` partners by shared order count, requiring at least ``min_orders``.

    ``confidence`` is the fraction of the product's orders that also contain the partner. An order with more than
    ``bulk_size`` products is handled as a bulk order, which affects only performance.
    """
    orders = sales.filter_orders_by_status(tables.order_header).select("sales_order_id")
    order_lines = skew_aware_join(
        tables.order_detail, orders, "sales_order_id", "left_semi"
    )
    items = materialize(order_lines.select("sales_order_id", "product_id").distinct())
    bulk_orders = materialize(
        items.groupBy("sales_order_id").count().where(F.col("count") > bulk_size)
    )

    # Prune early: a product in fewer than min_orders orders cannot share that many with another product.
    frequent_products = (
        items.groupBy("product_id")
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    eligible_products = frequent_products.join(
        catalog.get_eligible_products(tables.product, tables.inventory),
        "product_id",
        "left_semi",
    )

    pair_counts = _count_shared_orders(
        skew_aware_join(items, bulk_orders, "sales_order_id", "left_anti"),
        eligible_products,
    )
    if not bulk_orders.isEmpty():
        bulk_items = skew_aware_join(
            skew_aware_join(items, bulk_orders, "sales_order_id", "left_semi"),
            frequent_products,
            "product_id",
            "left_semi",
        )
        pair_counts = _add_bulk_orders(
            pair_counts, bulk_items, eligible_products, top_n
        )
    frequent_pairs = pair_counts.where(
        (F.col("shared_orders") >= min_orders)
        & (F.col("product_id") != F.col("partner_id"))
    )
    top_pairs = top_n_per_group(
        frequent_pairs, ["product_id"], [F.desc("shared_orders"), "partner_id"], top_n
    )
    confidence = (F.col("shared_orders") / F.col("orders")).alias("confidence")
    return top_pairs.join(frequent_products, "product_id").select(
        "product_id", "rank", "partner_id", "shared_orders", confidence
    )


def _count_shared_orders(items: DataFrame, eligible_products: DataFrame) -> DataFrame:
    """Count the orders each eligible product shares with each partner. Orders in ``items`` must be of bounded size."""
    return (
        skew_aware_join(items, eligible_products, "product_id", "left_semi")
        .join(items.withColumnRenamed("product_id", "partner_id"), "sales_order_id")
        .groupBy("product_id", "partner_id")
        .agg(F.count("*").alias("shared_orders"))
    )


def _add_bulk_orders(
    pair_counts: DataFrame,
    bulk_items: DataFrame,
    eligible_products: DataFrame,
    top_n: int,
) -> DataFrame:
    """Add shared bulk orders to each pair's count, and include pairs that can reach the top N on bulk orders alone."""
    product_groups = materialize(_group_products_by_bulk_orders(bulk_items))
    eligible_groups = materialize(
        product_groups.join(eligible_products, "product_id", "left_semi")
    )
    partner_groups = product_groups.select(
        F.col("product_id").alias("partner_id"), F.col("kind").alias("partner_kind")
    )

    def get_group_orders(groups: DataFrame, group_column: str) -> DataFrame:
        renamed = bulk_items.withColumnRenamed("product_id", group_column)
        return materialize(
            skew_aware_join(
                renamed,
                groups.select(group_column).distinct(),
                group_column,
                "left_semi",
            )
        )

    cooccurrences = spread_join(
        get_group_orders(eligible_groups, "kind"),
        get_group_orders(partner_groups, "partner_kind"),
        "sales_order_id",
    )
    common = materialize(
        cooccurrences.groupBy("kind", "partner_kind").agg(F.count("*").alias("in_bulk"))
    )
    candidate_pairs = (
        union_by_name(
            [
                pair_counts,
                skew_aware_join(
                    eligible_groups,
                    _get_top_bulk_partners(common, partner_groups, top_n),
                    "kind",
                ),
            ]
        )
        .groupBy("product_id", "partner_id")
        .agg(F.coalesce(F.sum("shared_orders"), F.lit(0)).alias("ordinary"))
    )
    with_groups = skew_aware_join(
        skew_aware_join(candidate_pairs, eligible_groups, "product_id", "left"),
        partner_groups,
        "partner_id",
        "left",
    )
    shared_orders = (F.col("ordinary") + F.coalesce("in_bulk", F.lit(0))).alias(
        "shared_orders"
    )
    return skew_aware_join(
        with_groups, common, ["kind", "partner_kind"], "left"
    ).select("product_id", "partner_id", shared_orders)


def _group_products_by_bulk_orders(bulk_items: DataFrame) -> DataFrame:
    """Assign each product a ``kind``: the lowest product id with the same bulk orders, compared by a 128-bit digest."""
    digest_exprs = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "sales_order_id"))
        for seed in (1, 2)
    }
    digests = bulk_items.groupBy("product_id").agg(
        *(expr.alias(name) for name, expr in digest_exprs.items())
    )
    group_ids = digests.groupBy(*digest_exprs).agg(F.min("product_id").alias("kind"))
    return skew_aware_join(digests, group_ids, list(digest_exprs)).select(
        "product_id", "kind"
    )


def _get_top_bulk_partners(
    common: DataFrame, partner_groups: DataFrame, top_n: int
) -> DataFrame:
    """Return each product group's top partners, counting only bulk orders.

    Products in a group differ only by id, so it is enough to consider the lowest ids of the top groups. Each step
    keeps ``top_n + 1`` rows per key, because a product cannot be its own partner.
    """
    top_groups = top_n_per_group(
        common, ["kind"], [F.desc("in_bulk"), "partner_kind"], top_n + 1
    ).drop("rank")
    lowest_id_partners = top_n_per_group(
        partner_groups, ["partner_kind"], ["partner_id"], top_n + 1
    ).drop("rank")
    candidates = skew_aware_join(top_groups, lowest_id_partners, "partner_kind")
    return top_n_per_group(
        candidates, ["kind"], [F.desc("in_bulk"), "partner_id"], top_n + 1
    )
