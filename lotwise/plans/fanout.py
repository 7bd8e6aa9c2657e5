"""A many-to-many join that balances its output, as well as its input, across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.plans.joins import broadcast_if_small, skew_aware_join, union_by_name
from lotwise.plans.ordered import get_shuffle_partitions, task_rows
from lotwise.sources.scratch import materialize


def spread_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables on an integer key that may have many rows on both sides.

    Adaptive execution splits partitions by input size, so it misses a key whose few thousand rows produce millions of
    pairs. Such keys are salted on both sides, giving square tiles of about one task's size that are evenly distributed.
    """
    spark = left.sparkSession
    tile_size = math.isqrt(task_rows(spark))
    tagged_keys = [
        df.select(key, F.lit(1).alias(name))
        for name, df in (("_left", left), ("_right", right))
    ]
    key_counts = (
        union_by_name(tagged_keys)
        .groupBy(key)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    )
    hot_keys = key_counts.where(
        F.col("_left").cast("double") * F.col("_right") > task_rows(spark)
    )
    tile_counts = (
        F.ceil(F.col(name) / tile_size).alias(f"{name}_tiles")
        for name in ("_left", "_right")
    )
    hot_keys = materialize(hot_keys.select(key, *tile_counts))
    if hot_keys.isEmpty():
        return left.join(right, key)
    hot_keys = broadcast_if_small(hot_keys)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each hot-key row to one salt on its own side and replicate it for every salt of the other side."""
        salt = F.pmod(F.xxhash64(*df.columns), f"{side}_tiles").alias(side)
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)
        ).alias(other_side)
        salted = skew_aware_join(df, hot_keys, key).select(
            *df.columns, salt, other_salts
        )
        return salted.repartition(get_shuffle_partitions(spark), key, "_left", "_right")

    unsalted_join = skew_aware_join(left, hot_keys, key, "left_anti").join(
        skew_aware_join(right, hot_keys, key, "left_anti"), key
    )
    salted_join = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), [key, "_left", "_right"]
    )
    return unsalted_join.unionByName(salted_join.drop("_left", "_right"))
