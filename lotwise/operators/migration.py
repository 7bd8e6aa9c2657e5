"""Validate exported auctions and bids against the constraints of the target database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.operators.bidding import check_bidders
from lotwise.plans.graphs import connected_components
from lotwise.plans.joins import skew_aware_join
from lotwise.sources.scratch import materialize
from lotwise.sources.tables import Tables

LOADED = "LOADED"
WINNER_NOT_LOADED = "WINNER_NOT_LOADED"


def validate_migration(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the auctions and bids with a ``verdict`` column: the first rule each row violates, or LOADED.

    An auction requires a known status and product, and its winning bid must be loaded. If Active, it must also have
    the lowest ID among its product's Active auctions. A bid requires a known customer and a loaded auction. Errors
    therefore cascade through dependency chains of any length, while valid rows with circular references still load.
    """
    bids = check_bidders(tables.bids, tables.customer_account)
    auctions = materialize(
        _propagate_winner_errors(materialize(_with_direct_errors(tables, bids)))
    )
    loaded_auctions = auctions.where(F.col("verdict") == LOADED).select(
        "auction_id", "verdict"
    )
    verdict = F.coalesce(
        rules.bidder_rejection_reason(), "verdict", F.lit("AUCTION_NOT_LOADED")
    ).alias("verdict")
    validated_bids = skew_aware_join(
        bids, loaded_auctions, "auction_id", "left"
    ).select(*tables.bids.columns, verdict)
    return auctions.select(*tables.auctions.columns, "verdict"), materialize(
        validated_bids
    )


def _with_direct_errors(tables: Tables, bids: DataFrame) -> DataFrame:
    """Add ``fault`` (the auction's own validation error) and ``depends_on`` (the auction of its winning bid)."""
    auctions = tables.auctions
    is_active = rules.has_status(codes.ACTIVE)
    first_active = (
        auctions.where(is_active)
        .groupBy("product_id")
        .agg(F.min("auction_id").alias("first_active"))
    )
    products = tables.product.select("product_id", F.lit(True).alias("known")).join(
        first_active, "product_id", "left"
    )
    valid_bids = skew_aware_join(
        bids.where("known_customer"), auctions, "auction_id", "left_semi"
    )
    winner_lookup = valid_bids.select(
        F.col("bid_id").alias("winner_bid"), F.col("auction_id").alias("depends_on")
    )
    error_code = (
        F.when(
            ~F.col("status").isin(*codes.STATUSES).eqNullSafe(True), "UNKNOWN_STATUS"
        )
        .when(
            F.col("product_id").isNotNull() & F.col("known").isNull(), "UNKNOWN_PRODUCT"
        )
        .when(
            is_active & (F.col("first_active") < F.col("auction_id")),
            codes.ALREADY_LISTED,
        )
        .when(
            F.col("winner_bid").isNotNull() & F.col("depends_on").isNull(),
            WINNER_NOT_LOADED,
        )
    )
    with_product = skew_aware_join(auctions, products, "product_id", "left")
    return skew_aware_join(
        with_product, winner_lookup, "winner_bid", "left"
    ).withColumn("fault", error_code)


def _propagate_winner_errors(auctions: DataFrame) -> DataFrame:
    """Add the ``verdict`` column, including errors propagated through winning-bid dependencies.

    A valid auction depends on at most one other, so all auctions in a connected component lead to the same root or
    cycle. If the root is invalid, the whole component is rejected.
    """
    edges = (
        auctions.where(F.col("fault").isNull())
        .select("auction_id", "depends_on")
        .toDF("a", "b")
    )
    labelled = auctions.join(
        connected_components(edges).withColumnRenamed("node", "auction_id"),
        "auction_id",
        "left",
    )
    invalid_components = labelled.where(F.col("fault").isNotNull()).select(
        "label", F.lit(WINNER_NOT_LOADED).alias("inherited")
    )
    with_errors = skew_aware_join(
        labelled, invalid_components.distinct(), "label", "left"
    )
    return with_errors.withColumn(
        "verdict", F.coalesce("fault", "inherited", F.lit(LOADED))
    )
