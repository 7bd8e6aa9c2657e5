"""Pre-filter a large table to the keys referenced by a small batch, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.plans.joins import broadcast_if_small, skew_aware_join
from lotwise.sources.scratch import materialize


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, which must have a single integer column with the same name as in ``df``.

    The key range is pushed down to the file scan, skipping most of a table sorted by key. Small key sets are broadcast.
    """
    [key] = keys.columns
    keys = materialize(keys.distinct())
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    in_range = df.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return skew_aware_join(in_range, broadcast_if_small(keys), key, "left_semi")
