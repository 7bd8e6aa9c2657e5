"""Behavioural segmentation of bidders for targeted campaign messages."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.bidders import LAST_MINUTE_WINDOW
from lotwise.plans.joins import skew_aware_join
from lotwise.sources.scratch import materialize


def build_bidder_profiles(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return each bidder's bid count, auction count and share of bids placed in an auction's last minutes or later."""
    is_late = F.col("bid_date") >= F.col("expire_date") - F.lit(LAST_MINUTE_WINDOW)
    return (
        skew_aware_join(bids, auctions, "auction_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("bid_count"),
            F.count_distinct("auction_id").alias("auction_count"),
            (F.count_if(is_late) / F.count("*")).alias("late_share"),
        )
    )


def segment_bidders(
    bids: DataFrame, auctions: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the output of :func:`build_bidder_profiles` with k-means, numbering segments from least to most active.

    Counts are log-transformed and all three features are standardised, so a few very active bidders cannot
    dominate.
    """
    profiles = materialize(build_bidder_profiles(bids, auctions))
    features = [F.log("bid_count"), F.log("auction_count"), F.col("late_share")]
    moments = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    # Most bidders share a few profiles, so deduplicate the feature vectors and weight each by its count.
    weighted = profiles.groupBy(F.array(*scaled_features).alias("point")).count()
    training = weighted.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    model = KMeans(k=segments, weightCol="count", seed=seed, maxIter=30).fit(training)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(_squared_distance(scaled_features, centroid) for centroid in centroids)
    )
    return profiles.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(
        (F.pow(coordinate - target, 2) for coordinate, target in zip(point, centroid)),
        F.lit(0.0),
    )
