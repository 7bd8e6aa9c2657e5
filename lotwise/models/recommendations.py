"""Recommend products in Active auctions to past bidders.

A score is the estimated probability that the customer's next auction is for this product: their affinity for its
category times the product's share of that category's appeal. The ranking within a category is the same for all
customers, so candidates come from the top of a few ranked lists, which avoids a cross join of customers and
products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.money import ratio
from lotwise.functions.timestamps import at
from lotwise.plans.joins import skew_aware_join, union_by_name, top_n_per_group
from lotwise.plans.ordered import OrderedGroups, running_sum
from lotwise.sources.scratch import materialize

# The global list ranks all products, alongside the per-category lists. Its weight is a pseudocount of products bid on.
_GLOBAL_LIST_ID = 0
_GLOBAL_LIST_WEIGHT = 0.5
# Pseudocount of average auctions used to smooth a product's bidders per auction towards the mean.
_POPULARITY_PRIOR = 1.0


def recommend_auctions(
    bids: DataFrame,
    auctions: DataFrame,
    product: DataFrame,
    learn_before: datetime,
    per_customer: int = 5,
) -> DataFrame:
    """Return the top products in Active auctions for each customer with a bid before ``learn_before``.

    Products that the customer bid on before that date are excluded.
    """
    list_ids = F.array(F.xxhash64("category"), F.lit(_GLOBAL_LIST_ID)).alias("lists")
    listings = skew_aware_join(
        auctions, product.select("product_id", "list_price", list_ids), "product_id"
    )
    training_bids = skew_aware_join(
        bids.where(F.col("bid_date") < at(learn_before)), listings, "auction_id"
    )
    history = materialize(
        training_bids.select("customer_id", "product_id", "lists").distinct()
    )
    ranked_lists = _build_ranked_lists(listings, history, learn_before)

    category_score = F.when(F.col("list") == _GLOBAL_LIST_ID, 0.0).otherwise(
        F.col("products") * F.col("share")
    )
    candidates = (
        skew_aware_join(
            _generate_candidate_ranks(history, ranked_lists, per_customer),
            ranked_lists,
            ["list", "place"],
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(category_score + _GLOBAL_LIST_WEIGHT * F.col("general_share")).alias(
                "weight"
            )
        )
        .join(history, ["customer_id", "product_id"], "left_anti")
    )
    top_candidates = top_n_per_group(
        candidates, ["customer_id"], [F.desc("weight"), "product_id"], per_customer
    )
    product_counts = history.groupBy("customer_id").count()
    score = (F.col("weight") / (F.col("count") + _GLOBAL_LIST_WEIGHT)).alias("score")
    return top_candidates.join(product_counts, "customer_id").select(
        "customer_id", "rank", "product_id", score
    )


def _generate_candidate_ranks(
    history: DataFrame, ranked_lists: DataFrame, per_customer: int
) -> DataFrame:
    """Return the candidate ranks (``place``) for each customer and list, with the count of ``products`` they bid on.

    The best unseen products are either at the top of the list or directly after a seen product that is near the top.
    """
    keys = ["customer_id", "list"]
    seen = history.select("customer_id", "product_id", F.explode("lists").alias("list"))
    seen_ranks = skew_aware_join(
        seen,
        ranked_lists.select("list", "product_id", "place"),
        ["list", "product_id"],
        "left",
    )
    seen_counts = seen_ranks.groupBy(*keys).agg(
        F.count("*").alias("products"), F.count("place").alias("known")
    )
    top_seen = skew_aware_join(seen_ranks, seen_counts, keys).where(
        F.col("place") < F.col("known") + per_customer
    )
    start_ranks = union_by_name([seen_counts.withColumn("place", F.lit(0)), top_seen])
    next_ranks = F.sequence(F.col("place") + 1, F.col("place") + per_customer)
    return start_ranks.select(*keys, "products", F.explode(next_ranks).alias("place"))


def _build_ranked_lists(
    listings: DataFrame, history: DataFrame, learn_before: datetime
) -> DataFrame:
    """Return products in Active auctions with their rank (``place``) and ``share`` of appeal in each ``list``.

    Appeal is a product's historical bidders per auction, times a factor for its current opening discount from the
    list price.
    """
    is_past = F.col("start_date") < at(learn_before)
    opening_ratio = F.coalesce(
        ratio(F.col("initial_bid_price"), F.col("list_price")), F.lit(1.0)
    )
    discount_factor = 1.25 - F.least(F.greatest(opening_ratio, F.lit(0.0)), F.lit(1.0))
    products = listings.groupBy("product_id", "lists").agg(
        F.count_if(is_past).alias("past"),
        F.max(F.when(rules.has_status(codes.ACTIVE), discount_factor)).alias("bargain"),
    )
    mean = (history.count() + 1) / (
        listings.where(is_past).agg(F.count("*")).scalar() + 1
    )
    popularity = (F.coalesce("count", F.lit(0)) + _POPULARITY_PRIOR * mean) / (
        F.col("past") + _POPULARITY_PRIOR
    )
    entries = materialize(
        products.where(F.col("bargain").isNotNull())
        .join(history.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            (popularity * F.col("bargain")).alias("appeal"),
            F.explode("lists").alias("list"),
        )
    )
    groups = OrderedGroups.measure(entries, "list", ["appeal", "product_id"])
    ranked = groups.scan(entries, backward=True, place=running_sum(F.lit(1)))
    totals = entries.groupBy("list").agg(F.sum("appeal").alias("total"))
    global_total = (
        totals.where(F.col("list") == _GLOBAL_LIST_ID).agg(F.max("total")).scalar()
    )
    shares = {
        "share": F.col("appeal") / F.col("total"),
        "general_share": F.col("appeal") / global_total,
    }
    return materialize(
        skew_aware_join(ranked, totals, "list")
        .withColumns(shares)
        .drop("appeal", "total")
    )
