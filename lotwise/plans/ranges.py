"""Range joins and aggregations whose cost scales with input and output size, not points times ranges.

An equi-join with a range filter compares every range of a key with every point of that key. To avoid
that, range endpoints are sorted together with the points, and the running aggregates at each range's two
endpoints determine what it contains.

``points`` have the key and a time. ``ranges`` are distinct rows with the key, ``range_start`` (inclusive) and
``range_end`` (exclusive). A range with null or reversed bounds is empty, and a null key matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lotwise.plans.joins import skew_aware_join, union_by_name
from lotwise.plans.ordered import (
    OrderedGroups,
    RunningAggregate,
    running_min,
    running_sum,
    task_rows,
)
from lotwise.sources.scratch import materialize

# Approximate upper bound on the number of non-matching rows that each row is compared with.
_POINTS_PER_BLOCK = 128
_BLOCKS_PER_ROW = 4096
# Timeline row roles, in their sort order for equal timestamps.
_START, _END, _POINT = range(3)


def count_rows_per_key(ranges: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Count the ``ranges`` and ``points`` of each key that has at least one point, and materialize the result."""
    is_point = F.col("is_point")
    tagged_keys = [
        ranges.select(key, F.lit(False).alias("is_point")),
        points.select(key, F.lit(True).alias("is_point")),
    ]
    sizes = (
        union_by_name(tagged_keys)
        .groupBy(key)
        .agg(
            F.count_if(~is_point).alias("ranges"), F.count_if(is_point).alias("points")
        )
    )
    return materialize(sizes.where(F.col("points") > 0))


def find_hot_keys(sizes: DataFrame, key: str) -> DataFrame | None:
    """Return the keys in :func:`count_rows_per_key` output too costly for a plain join, or None if there are none."""
    max_task_rows = task_rows(sizes.sparkSession)
    hot_keys = sizes.where(
        (F.least("ranges", "points") > _POINTS_PER_BLOCK)
        | (F.col("points") > max_task_rows)
    ).select(key)
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return None
    return F.broadcast(hot_keys) if hot_key_count <= max_task_rows else hot_keys


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each range to the points it contains. With ``how="left"``, an empty range produces one row.

    Most keys have few ranges or few points, and a plain join is cheapest for them. Keys that have many of both,
    or too many points for one task, are joined block by block instead.

    ``also_on`` names additional non-null join keys. ``sizes`` may supply :func:`count_rows_per_key` output for
    similar tables that are cheaper to count; it selects the join strategy and does not affect the result.
    """
    if sizes is None:
        sizes = count_rows_per_key(ranges, points, key)
    hot_keys = find_hot_keys(sizes, key)
    if hot_keys is None:
        return _join_on_key(ranges, points, key, time_col, how, also_on)

    regular_inputs = [
        skew_aware_join(df, hot_keys, key, "left_anti") for df in (ranges, points)
    ]
    hot_inputs = [
        skew_aware_join(df, hot_keys, key, "left_semi") for df in (ranges, points)
    ]
    regular_join = _join_on_key(*regular_inputs, key, time_col, how, also_on)
    return regular_join.unionByName(
        _join_on_blocks(*hot_inputs, key, time_col, how, also_on)
    )


def compute_range_totals(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each range, sum ``sum_cols`` over its points (0 if none) and add their earliest time as ``first_time``.

    Ranges are never joined to points: each total is the suffix sum at the range's start minus the one at its end.
    """
    suffix_aggs = {name: running_sum(F.col("_point")[name]) for name in sum_cols}
    suffix_aggs["first_time"] = running_min(F.col("_point")[time_col])
    scanned = _scan_backward(
        _build_timeline(ranges, points, key, time_col), key, suffix_aggs
    )
    first_time = _value_at(_START, "first_time")
    return _group_by_range(scanned, ranges).agg(
        *(
            (_total_at(_START, name) - _total_at(_END, name)).alias(name)
            for name in sum_cols
        ),
        F.when(first_time < F.col("range_end"), first_time).alias("first_time"),
    )


def _join_on_key(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    how: str,
    also_on: Sequence[str],
) -> DataFrame:
    key_aliases = {name: f"_point_{name}" for name in also_on}
    conditions = [
        F.col(time_col) >= F.col("range_start"),
        F.col(time_col) < F.col("range_end"),
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
    ]
    return skew_aware_join(
        ranges, points.withColumnsRenamed(key_aliases), key, how, conditions
    ).drop(*key_aliases.values())


def _join_on_blocks(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    how: str,
    also_on: Sequence[str],
) -> DataFrame:
    """Number each key's points, bucket them into small blocks, and join each range to only the blocks it overlaps."""
    is_point = F.col("_role") == _POINT
    timeline = _build_timeline(ranges, points, key, time_col, also_on)
    scanned = _scan_backward(
        timeline, key, {"_number": running_sum(is_point.cast("long"))}, also_on
    )

    payload_cols = [name for name in points.columns if name not in (key, *also_on)]
    numbered_points = scanned.where(is_point).select(
        key,
        "_number",
        _block_index("_number").alias("_block"),
        *(f"_point.{name}" for name in payload_cols),
    )
    spans = _group_by_range(scanned, ranges).agg(
        (_total_at(_END, "_number") + 1).alias("_low"),
        _total_at(_START, "_number").alias("_high"),
    )
    is_empty = F.col("_block").isNull()
    is_in_range = F.col("_number").between(F.col("_low"), F.col("_high"))
    joined = skew_aware_join(
        _explode_blocks(spans), numbered_points, [key, "_block"], how
    )
    return joined.where(is_empty | is_in_range).select(*ranges.columns, *payload_cols)


def _explode_blocks(spans: DataFrame) -> DataFrame:
    """Emit one row per block from ``_low`` to ``_high``. Two explodes keep arrays small even for billions of points."""
    first_block = _block_index("_low")
    last_block = _block_index("_high")
    strides = F.when(
        F.col("_low") <= F.col("_high"),
        F.sequence(first_block, last_block, F.lit(_BLOCKS_PER_ROW)),
    )
    blocks = F.sequence(
        "_stride", F.least(F.col("_stride") + _BLOCKS_PER_ROW - 1, last_block)
    )
    return spans.withColumn("_stride", F.explode_outer(strides)).withColumn(
        "_block", F.explode_outer(blocks)
    )


def _build_timeline(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Union points and range endpoints. The ``_tie`` tiebreaker lets rows with equal times be split across tasks."""
    is_valid_range = F.col("range_start") < F.col("range_end")
    endpoints = F.array(
        F.struct(
            F.when(is_valid_range, F.col("range_start")).alias("_time"),
            F.lit(_START).alias("_role"),
        ),
        F.struct(
            F.when(is_valid_range, F.col("range_end")).alias("_time"),
            F.lit(_END).alias("_role"),
        ),
    )
    endpoint_rows = ranges.select(
        key, *also_on, F.inline(endpoints), F.struct("*").alias("_range")
    )
    point_rows = points.where(
        F.col(key).isNotNull() & F.col(time_col).isNotNull()
    ).select(
        key,
        *also_on,
        F.col(time_col).alias("_time"),
        F.lit(_POINT).alias("_role"),
        F.struct("*").alias("_point"),
    )
    return materialize(
        union_by_name([endpoint_rows, point_rows]).withColumn(
            "_tie", F.hash("_range", "_point")
        )
    )


def _scan_backward(
    timeline: DataFrame,
    key: str,
    columns: dict[str, RunningAggregate],
    also_on: Sequence[str] = (),
) -> DataFrame:
    groups = OrderedGroups.measure(timeline, key, [*also_on, "_time", "_role", "_tie"])
    return groups.scan(timeline, backward=True, **columns)


def _group_by_range(scanned: DataFrame, ranges: DataFrame) -> GroupedData:
    endpoint_rows = (
        scanned.where(F.col("_role") != _POINT)
        .drop(*ranges.columns)
        .select("*", "_range.*")
    )
    return endpoint_rows.groupBy(*ranges.columns)


def _value_at(role: int, column: str) -> Column:
    return F.max(
        F.when((F.col("_role") == role) & F.col("_time").isNotNull(), F.col(column))
    )


def _total_at(role: int, column: str) -> Column:
    return F.coalesce(_value_at(role, column), F.lit(0))


def _block_index(row_number_col: str) -> Column:
    return F.expr(f"{row_number_col} div {_POINTS_PER_BLOCK}")
