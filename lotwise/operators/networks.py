"""Customer graph analytics: linked accounts, bidding ring detection and bidder ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.operators.bidders import order_bids_by_auction
from lotwise.operators.settlement import winning_bids
from lotwise.plans.graphs import connected_components, assign_group_ids, page_rank
from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import running_max
from lotwise.sources.scratch import materialize


def linked_accounts(
    customer_account: DataFrame, entity_address: DataFrame
) -> DataFrame:
    """Group accounts that are transitively linked by shared persons, stores or addresses.

    Every account gets a ``group_id`` (the lowest customer ID in its group) and a ``group_size``. The graph's nodes
    are persons and stores, so a path can pass through an entity that has no account.
    """
    entity_id = F.col("business_entity_id")
    # Linking each entity at an address to one representative gives the same components as linking all pairs.
    entity_id_bounds = entity_address.groupBy("address_id").agg(
        F.min(entity_id).alias("first"), F.max(entity_id).alias("last")
    )
    shared_addresses = skew_aware_join(
        entity_address,
        entity_id_bounds.where(F.col("first") < F.col("last")),
        "address_id",
    )
    edges = [
        shared_addresses.select(entity_id.alias("a"), F.col("first").alias("b")),
        customer_account.select(
            F.col("person_id").alias("a"), F.col("store_id").alias("b")
        ),
    ]
    accounts = customer_account.select(
        "customer_id", F.coalesce("person_id", "store_id").alias("node")
    )
    labelled = skew_aware_join(
        accounts, connected_components(union_by_name(edges)), "node", "left"
    ).select("customer_id", F.coalesce("label", "node").alias("label"))
    return assign_group_ids(
        labelled, "customer_id", "group_id", "group_size"
    ).withColumns(
        {
            "group_id": F.coalesce("group_id", "customer_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def with_previous_bidder(bids: DataFrame) -> DataFrame:
    """Add ``previous_id``, the customer who placed the preceding bid in the same auction."""
    previous_bid = running_max(
        F.struct("bid_date", "bid_id", "customer_id"), inclusive=False
    )
    with_previous = order_bids_by_auction(bids).scan(bids, previous=previous_bid)
    return with_previous.select(
        *bids.columns, F.col("previous.customer_id").alias("previous_id")
    )


def bidder_rings(
    bids: DataFrame, min_shared_auctions: int = 3, share_denominator: int = 5
) -> DataFrame:
    """Detect rings of customers who repeatedly bid right after one another, a sign of shill bidding.

    Two customers are linked if they place consecutive bids in at least ``min_shared_auctions`` auctions, and in
    at least ``1 / share_denominator`` of the auctions that each of them bids in.
    """
    auction_counts = bids.groupBy("customer_id").agg(
        F.count_distinct("auction_id").alias("entered")
    )
    auction_counts = auction_counts.where(F.col("entered") >= min_shared_auctions)
    pair_keys = (
        F.least("customer_id", "previous_id").alias("a"),
        F.greatest("customer_id", "previous_id").alias("b"),
    )
    edges = (
        with_previous_bidder(bids)
        .where(F.col("customer_id") != F.col("previous_id"))
        .groupBy(*pair_keys)
        .agg(F.count_distinct("auction_id").alias("duels"))
        .where(F.col("duels") >= min_shared_auctions)
    )
    for endpoint in ("a", "b"):
        edges = skew_aware_join(
            edges, auction_counts.withColumnRenamed("customer_id", endpoint), endpoint
        )
        edges = edges.where(
            F.col("duels") * share_denominator >= F.col("entered")
        ).drop("entered")
    edges = materialize(edges)

    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    rings = assign_group_ids(
        connected_components(edges), "node", "ring_id", "ring_size"
    )
    return rings.join(degrees, "node").withColumnsRenamed(
        {"node": "customer_id", "count": "partners"}
    )


def compute_bidder_strength(
    bids: DataFrame, auctions: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score the bidders in Closed auctions with PageRank, using an edge from each loser to the top bidder.

    Beating a strong bidder therefore counts more than winning unopposed. A customer has at most one loss per auction,
    regardless of bid count. ``losses`` counts the customer's own losses and ``beaten`` counts others' losses to them.
    """
    closed_auctions = auctions.where(rules.has_status(codes.CLOSED))
    top_bidders = (
        winning_bids(bids)
        .join(closed_auctions, "auction_id", "left_semi")
        .select("auction_id", "leader_id")
    )
    pairwise_losses = materialize(
        skew_aware_join(
            bids.select("auction_id", "customer_id").distinct(),
            top_bidders,
            "auction_id",
        )
        .groupBy(F.col("customer_id").alias("node"), F.col("leader_id").alias("target"))
        .agg(F.count_if(F.col("customer_id") != F.col("leader_id")).alias("times"))
    )
    loss_count = F.col("times")
    endpoint_counts = [
        pairwise_losses.select("node", loss_count.alias("losses")),
        pairwise_losses.select(
            F.col("target").alias("node"), loss_count.alias("beaten")
        ),
    ]
    agg_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("losses", "beaten")
    )
    nodes = materialize(union_by_name(endpoint_counts).groupBy("node").agg(*agg_exprs))
    loss_edges = skew_aware_join(pairwise_losses.where(loss_count > 0), nodes, "node")
    weighted_edges = materialize(
        loss_edges.select(
            "node", "target", (loss_count / F.col("losses")).alias("share")
        )
    )
    return page_rank(nodes, weighted_edges, steps, damping).select(
        F.col("node").alias("customer_id"),
        F.col("score").alias("strength"),
        "losses",
        "beaten",
    )
