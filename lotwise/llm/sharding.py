"""Sharding along a Hilbert curve, so that each shard covers a small box of the metadata and readers can skip files.

Each dimension is quantised by rank, the cells are put in the order of the curve, and the ordered rows are cut into
runs of equal length. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.frames import unique_column_name
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.ordered import running_sum, with_running_aggregates
from lotwise.plans.search import SortedTable
from lotwise.sources.scratch import materialize

_MAX_DIMENSIONS = 8
# monotonically_increasing_id() has the row's number within its partition in this many low bits.
_ROW_BITS = 33


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of the shards are at most one apart. ``dimensions`` names up to eight columns of any ordered type.
    Each is cut into at most ``2 ** bits`` cells of about equally many rows, with null as its lowest value.

    Rows in one cell are ordered by ``doc_id``, so a crowded cell spreads over tasks and shards, and reruns agree.
    Repeated rows get neighbouring places. All columns pass through unchanged, but those named like the three new
    ones are replaced. With fewer rows than shards some stay empty, and no rows give no rows.
    """
    if (
        shards < 1
        or not 0 < len(dimensions) <= _MAX_DIMENSIONS
        or not 0 < bits <= min(16, 62 // len(dimensions))
    ):
        raise ValueError(
            "needs a shard, 1 to 8 dimensions, and at most 16 bits for each and 62 for all"
        )
    total = max(docs.count(), 1)
    cells = run_concurrently(
        docs.sparkSession,
        *(partial(_cell_index, docs, name, 1 << bits, total) for name in dimensions),
    )
    point, place, run = (
        unique_column_name(docs, name) for name in ("point", "place", "run")
    )

    on_curve = docs.withColumn(point, F.array(*cells))
    on_curve = on_curve.withColumn(
        "curve_index", hilbert_index(F.col(point), len(dimensions), bits)
    ).drop(point)
    ordered = on_curve.repartitionByRange("curve_index", "doc_id").sortWithinPartitions(
        "curve_index", "doc_id"
    )
    # Writing fixes the sampled range bounds, so that the counts below and the rows agree.
    ordered = materialize(ordered.withColumn(place, F.monotonically_increasing_id()))

    # One row per partition of the sort.
    partition = F.shiftright(place, _ROW_BITS)
    counts = ordered.select(partition.alias("partition")).groupBy("partition").count()
    before = F.sum("count").over(Window.orderBy("partition")) - F.col("count")
    runs = F.broadcast(
        counts.select(F.struct("partition", before.alias("before")).alias(run))
    )

    rank = F.col(run)["before"] + F.col(place).bitwiseAND((1 << _ROW_BITS) - 1)
    shard = _integer_divide(rank * shards, total)
    slot = rank - _integer_divide(shard * total + shards - 1, shards)
    placed = ordered.join(runs, partition == F.col(run)["partition"])
    return placed.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        place, run
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Store the result of :func:`hilbert_shards` in a new ``folder``.

    ``rows`` has a subfolder per shard, and ``bounds`` each shard's ``min`` and ``max`` of every dimension, from
    which a reader picks the shards that a filter can match.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{folder}/rows"
    )
    ranges = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    sharded.groupBy("shard").agg(*ranges).write.parquet(f"{folder}/bounds")


def hilbert_index(point: Column, dimensions: int, bits: int) -> Column:
    """The place on the Hilbert curve of an array of coordinates below ``2 ** bits``.

    After Hamilton, "Compact Hilbert indices", 2006. From the highest bit down, the coordinates pick a corner of the
    current cube. The curve visits the corners in Gray-code order, as seen from where it enters and how it is turned.
    """
    corners = range(1 << dimensions)
    step_of_corner = F.lit(sorted(corners, key=_gray_code))
    entry_of_step = F.lit([_gray_code(max(step - 1, 0) & ~1) for step in corners])
    turn_of_step = F.lit(
        [1 + _count_trailing_ones((step - 1) | 1 if step else 0) for step in corners]
    )

    def rotate_left(corner: Column, by: Column) -> Column:
        shifted = F.call_function("shiftleft", corner, by)
        return shifted.bitwiseOR(F.shiftright(shifted, dimensions)).bitwiseAND(
            corners[-1]
        )

    def state(index: Column, entry: Column, turn: Column) -> Column:
        return F.struct(
            index.cast("long").alias("index"),
            entry.alias("entry"),
            (turn % dimensions).alias("turn"),
        )

    def descend(cube: Column, bit: Column) -> Column:
        corner = sum(
            F.getbit(point[axis], bit).cast("int") * (1 << axis)
            for axis in range(dimensions)
        )
        step = F.get(
            step_of_corner,
            rotate_left(corner.bitwiseXOR(cube["entry"]), dimensions - cube["turn"]),
        )
        entry = cube["entry"].bitwiseXOR(
            rotate_left(F.get(entry_of_step, step), cube["turn"])
        )
        return state(
            cube["index"] * len(corners) + step,
            entry,
            cube["turn"] + F.get(turn_of_step, step),
        )

    whole_space = state(F.lit(0), F.lit(0), F.lit(1))
    return F.aggregate(F.lit(list(reversed(range(bits)))), whole_space, descend)[
        "index"
    ]


def _cell_index(docs: DataFrame, name: str, cells: int, total: int) -> Column:
    """A row's cell along one dimension, from exact counts. The cells in use are spread over the whole axis."""
    counts = docs.select(F.col(name).alias("value")).groupBy("value").count()
    ranked = with_running_aggregates(
        counts, ["value"], through=running_sum(F.col("count"))
    )
    per_cell = ranked.groupBy(
        _integer_divide((F.col("through") - F.col("count")) * cells, total)
    )
    starts = SortedTable.fetch(
        per_cell.agg(F.min(F.struct("value")).alias("start")).select("start.value"),
        cells,
    )
    nth = F.greatest(
        starts.count_up_to(F.struct(F.col(name).alias("value"))) - 1, F.lit(0)
    )
    return _integer_divide(nth.cast("long") * cells, max(starts.size, 1))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
