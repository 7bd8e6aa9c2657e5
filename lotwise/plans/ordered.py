"""Running aggregates per key that split hot keys across tasks.

A window puts all rows of a key in one task. :meth:`OrderedGroups.measure` samples the input and splits every
key that is well above the target task size into slices of consecutive rows. A scan then evaluates its window per
slice and combines it with the carry-over from the key's preceding slices. Slice boundaries (``cuts``) come from the
data rather than fixed time intervals, so a burst within one second is split too. Without hot keys, a scan is a
plain window.

Sampling only determines the boundaries. Every row is scanned, and the result does not depend on the boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.plans.joins import union_by_name
from lotwise.plans.search import SortedTable
from lotwise.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.lotwise.taskRows"
DEFAULT_TASK_ROWS = 100_000
SLICE_COLUMN = "_slice"

# Slicing reads a key's rows twice, so it only pays off for keys larger than twice the target task size.
_HOT_KEY_FACTOR = 2
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
# Caps the number of slice boundaries sent to every task, regardless of the number of shuffle partitions.
_MAX_TASKS = 8_192


def task_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over non-null values.

    ``combine`` merges two partial aggregates. ``inclusive`` includes the current row and its ties in the frame.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), inclusive
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running maximum. On a struct that starts with the order columns, this gives the latest row."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least, inclusive)


@dataclass(frozen=True)
class OrderedGroups:
    """A partitioning plan for rows grouped by ``key`` and sorted by ``order``.

    The slice boundaries in ``cuts`` affect only load balance, never results, so a plan can be reused for any
    table with these columns and similar skew.
    """

    key: str
    order: tuple[str, ...]
    row_count: int
    cuts: SortedTable | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        counts: DataFrame | None = None,
    ) -> OrderedGroups:
        """Count the rows of ``df`` and, unless they fit in one task, sample them to detect hot keys.

        The sample size and boundary count scale with the number of shuffle partitions, not the data. ``counts`` may
        supply a table whose ``rows`` column sums to each key's row count; ``df`` is then read only if a key is hot.
        """
        spark = df.sparkSession
        num_tasks = min(get_shuffle_partitions(spark), _MAX_TASKS)
        if counts is None:
            row_count = max_key_rows = df.count()
        else:
            key_counts = counts.groupBy(key).agg(F.sum("rows").alias("rows"))
            row_count, max_key_rows = (
                count or 0
                for count in key_counts.agg(F.sum("rows"), F.max("rows")).first()
            )
        target_task_rows = max(task_rows(spark), row_count / num_tasks)
        if max_key_rows <= _HOT_KEY_FACTOR * target_task_rows:
            return cls(key, tuple(order_by), row_count)

        fraction = min(1.0, _SLICES_PER_TASK * _SAMPLES_PER_SLICE / target_task_rows)
        samples_per_task = fraction * target_task_rows
        samples_per_slice = max(1, round(samples_per_task / _SLICES_PER_TASK))
        key_window = Window.partitionBy(key)
        sample = df.select(key, *order_by).sample(fraction=fraction, seed=0)
        numbered = sample.withColumns(
            {
                "_nth": F.row_number().over(key_window.orderBy(*order_by)),
                "_of": F.count("*").over(key_window),
            }
        )
        is_hot = F.col("_of") > _HOT_KEY_FACTOR * samples_per_task
        boundary_rows = numbered.where(
            is_hot & (F.col("_nth") % samples_per_slice == 0)
        )
        max_boundaries = 2 * _SLICES_PER_TASK * num_tasks
        boundaries = SortedTable.fetch(
            boundary_rows.select(key, *order_by).limit(max_boundaries), max_boundaries
        )
        return cls(
            key, tuple(order_by), row_count, boundaries if boundaries.size else None
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any hot key was detected."""
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The partition columns for the output of :meth:`with_slice`."""
        return [self.key, SLICE_COLUMN] if self.is_sliced else [self.key]

    def is_hot(self) -> Column:
        """Return a predicate for rows whose key is sliced. It can be pushed down to the file scan."""
        hot_keys = {boundary.get(self.key) for boundary in json.loads(self.cuts.json)}
        is_non_null_hot_key = F.col(self.key).isin(sorted(hot_keys - {None}))
        return (
            is_non_null_hot_key | F.col(self.key).isNull()
            if None in hot_keys
            else is_non_null_hot_key
        )

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate if any row has enough duplicates to fill a slice, since no boundary can separate them."""
        boundaries = json.loads(self.cuts.json) if self.is_sliced else []
        return (
            df.distinct()
            if any(
                boundary == next_boundary
                for boundary, next_boundary in pairwise(boundaries)
            )
            else df
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index, which increases in sort order within each hot key and is 0 for other keys."""
        if not self.is_sliced:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        slice_index = self.cuts.count_up_to(F.struct(self.key, *self.order))
        return df.withColumn(
            SLICE_COLUMN, F.when(self.is_hot(), slice_index).otherwise(0)
        )

    def scan(
        self, df: DataFrame, backward: bool = False, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates per key in ascending order, or in descending order if ``backward`` is set.

        An existing slice column is preserved so that the next step can reuse the shuffle.
        """
        direction = F.desc if backward else F.asc
        window = Window.partitionBy(*self.partition).orderBy(
            *map(direction, self.order)
        )
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg.aggregate(agg.value).over(
                window if agg.inclusive else preceding_rows
            )
            for name, agg in columns.items()
        }
        if not self.is_sliced:
            return df.withColumns(local_aggs)
        if SLICE_COLUMN not in df.columns:
            return self.scan(self.with_slice(df), backward, **columns).drop(
                SLICE_COLUMN
            )

        # Safe to broadcast: there is one row per slice, so the number of boundaries limits the size.
        carry_over = F.broadcast(self._carried(df, direction, columns))
        same_slice = F.col(self.key).eqNullSafe(F.col("_of_key")) & (
            F.col(SLICE_COLUMN) == F.col("_of_slice")
        )
        combined_aggs = {
            name: columns[name].combine(F.col(f"_carried_{name}"), local_aggs[name])
            for name in columns
        }
        return (
            df.join(carry_over, same_slice, "left")
            .withColumns(combined_aggs)
            .drop(*carry_over.columns)
        )

    def _carried(
        self,
        df: DataFrame,
        direction: Callable[[str], Column],
        columns: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Compute the carry-over for each slice of a hot key: the aggregates of all preceding slices."""
        values = df.where(self.is_hot()).select(
            *self.partition, *(agg.value.alias(name) for name, agg in columns.items())
        )
        values = values.where(
            reduce(or_, (F.col(name).isNotNull() for name in columns))
        )
        boundaries = df.sparkSession.range(1).select(F.posexplode(self.cuts.array()))
        all_slices = boundaries.select(
            F.col("col")[self.key].alias(self.key),
            F.explode(F.array("pos", F.col("pos") + 1)).alias(SLICE_COLUMN),
        )
        slice_totals = (
            union_by_name([values, all_slices])
            .groupBy(*self.partition)
            .agg(
                *(
                    agg.aggregate(F.col(name)).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        key_window = Window.partitionBy(self.key).orderBy(direction(SLICE_COLUMN))
        preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
        return slice_totals.select(
            F.col(self.key).alias("_of_key"),
            F.col(SLICE_COLUMN).alias("_of_slice"),
            *(
                agg.aggregate(F.col(name))
                .over(preceding_slices)
                .alias(f"_carried_{name}")
                for name, agg in columns.items()
            ),
        )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    backward: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the whole table, which is treated as a single key and sliced if it is large."""
    keyed_df = materialize(df.withColumn("_table", F.lit(0)))
    return (
        OrderedGroups.measure(keyed_df, "_table", order_by)
        .scan(keyed_df, backward, **columns)
        .drop("_table")
    )
