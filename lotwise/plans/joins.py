"""Skew-tolerant joins and rankings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_VALUES = 1_000_000


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Sequence[Column] = (),
) -> DataFrame:
    """Equi-join on integer keys in a way that lets adaptive execution split skewed partitions.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no downstream
    step reuses the join's partitioning. Joining to a per-key aggregate, or grouping by the key afterwards,
    silently disables the optimization. Comparing the keys' bitwise complements matches the same rows but
    gives the join its own partitioning.

    Pass the potentially skewed side as ``left``: outer, semi and anti joins can split only that side. Two
    consecutive lookups on the same key share their partitioning again, so join the two lookup tables first instead.
    ``where`` holds additional join conditions.
    """
    key_aliases = {
        key: f"_match_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    key_conditions = [
        F.bitwise_not(key) == F.bitwise_not(alias) for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, *where], how
    ).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it holds at most a million values. Otherwise joins shuffle.

    A value is about eight bytes. Pass ``values_per_row`` if the table has array or string columns.
    """
    row_size = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    return (
        F.broadcast(df)
        if (df.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_VALUES
        else df
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``by`` is empty, with a 1-based ``rank``.

    Each task keeps only its top ``n`` per group before the shuffle, so no task receives a large group in full.
    """
    if by:
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return ranked.where(F.col("rank") <= n)
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rollup_level(detail_label: str, subtotal_label: str) -> Column:
    """Return the ``level`` label for a two-column rollup, which distinguishes subtotals from null keys."""
    level = (
        F.when(F.grouping_id() == 0, detail_label)
        .when(F.grouping_id() == 1, subtotal_label)
        .otherwise("total")
    )
    return level.alias("level")
