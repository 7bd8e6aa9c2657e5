"""Sequential folds in which each row depends on the previous row's outcome, which window functions cannot express.

Each runs inside ``mapInArrow`` on rows that Spark has partitioned and sorted. The module imports nothing
from this package and is pickled by value with the tasks, so executors do not need the library installed.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

_MONEY_TYPE = pa.decimal128(19, 4)
_UNITS_TYPE = pa.decimal128(19, 0)


def climb(
    batches: Batches,
    by: Sequence[str],
    increment: Decimal,
    stated_bid_opens: bool,
    columns: Sequence[str],
) -> Batches:
    """Replay bids in constant memory, setting ``high_bid`` to the high bid before each row, and return ``columns``.

    Each group of consecutive rows with equal ``by`` columns starts from its first row's ``high_bid``. Each row bids
    its ``amount``, where null means an automatic bid. Consecutive duplicates, identified by ``seq``, are dropped.
    """
    increment_units = int(increment.scaleb(4))
    current_key = previous_seq = high_bid = initial_price = cap_price = None
    for batch in batches:
        keys = zip(*(_to_int_list(batch[name]) for name in by))
        prices = zip(
            *(
                _money_to_units(batch[name])
                for name in ("high_bid", "initial_bid_price", "cap_price")
            )
        )
        prior_high_bids, keep_mask = [], []
        for key, row_prices, seq, amount in zip(
            keys, prices, _to_int_list(batch["seq"]), _money_to_units(batch["amount"])
        ):
            if key != current_key:
                current_key = key
                high_bid, initial_price, cap_price = row_prices
            prior_high_bids.append(high_bid)
            keep_mask.append(seq != previous_seq)
            if seq != previous_seq and (
                amount is None or high_bid is not None or stated_bid_opens
            ):
                min_bid = (
                    initial_price if high_bid is None else high_bid + increment_units
                )
                bid = min_bid if amount is None else amount
                if bid >= min_bid and (cap_price is None or bid <= cap_price):
                    high_bid = bid
            previous_seq = seq
        updated_batch = batch.set_column(
            batch.schema.get_field_index("high_bid"),
            "high_bid",
            _units_to_money(prior_high_bids),
        )
        yield updated_batch.select(columns).filter(pa.array(keep_mask, pa.bool_()))


def tabulate_exits(batches: Batches, by: Sequence[str], increment: Decimal) -> Batches:
    """Map each group's ``may_be_first`` levels to the last level accepted when that ``level`` is accepted first.

    Levels must be sorted ascending. Paths that accept the same level are merged, so memory scales with the output.
    """
    increment_units = int(increment.scaleb(4))
    for key, rows in groupby(
        _iter_keyed_rows(batches, by, level=_money_to_units, may_be_first=_to_int_list),
        itemgetter(0),
    ):
        paths: deque[tuple[int, list[int]]] = deque()
        for _, level, may_be_first in rows:
            first_levels = [level] if may_be_first else []
            while paths and paths[0][0] + increment_units <= level:
                merged_levels = paths.popleft()[1]
                merged_levels += first_levels
                first_levels = merged_levels
            if first_levels:
                paths.append((level, first_levels))
        yield _build_exit_batch(
            by,
            [
                (*key, first_level, exit_level)
                for exit_level, first_levels in paths
                for first_level in first_levels
            ],
        )


def chain_exits(batches: Batches, by: Sequence[str], increment: Decimal) -> Batches:
    """Select the row of each slice's exit table that its auction reaches. ``by`` names the auction and slice columns."""
    increment_units = int(increment.scaleb(4))
    rows = _iter_keyed_rows(
        batches, by, first_level=_money_to_units, exit_level=_money_to_units
    )
    for _, auction_rows in groupby(rows, lambda row: row[0][0]):
        selected = []
        for key, first_level, exit_level in auction_rows:
            if not selected or (
                key != selected[-1][:2]
                and first_level >= selected[-1][-1] + increment_units
            ):
                selected.append((*key, first_level, exit_level))
        yield _build_exit_batch(by, selected)


def _iter_keyed_rows(
    batches: Batches, by: Sequence[str], **converters: Callable[[pa.Array], list]
) -> Iterator[tuple]:
    for batch in batches:
        keys = zip(*(_to_int_list(batch[name]) for name in by))
        yield from zip(
            keys, *(convert(batch[name]) for name, convert in converters.items())
        )


def _build_exit_batch(by: Sequence[str], rows: list[tuple]) -> pa.RecordBatch:
    auction_ids, slice_ids, first_levels, exit_levels = map(list, zip(*rows))
    columns = [
        pa.array(auction_ids, pa.int64()),
        pa.array(slice_ids, pa.int32()),
        _units_to_money(first_levels),
        _units_to_money(exit_levels),
    ]
    return pa.record_batch(columns, names=[*by, "first_level", "exit_level"])


def keep_disjoint(batches: Batches) -> Batches:
    """Keep each listing that starts after its product's last retained listing has ended. Uses constant memory."""
    current_product_id = last_ended = None
    for batch in batches:
        listings = zip(
            _to_int_list(batch["product_id"]),
            _iter_positions(batch["listed"]),
            _iter_positions(batch["ended"]),
        )
        keep_mask = []
        for product_id, listed, ended in listings:
            is_disjoint = product_id != current_product_id or listed > last_ended
            keep_mask.append(is_disjoint)
            if is_disjoint:
                current_product_id, last_ended = product_id, ended
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def merge_edges(batches: Batches) -> Batches:
    """Run union-find on one partition's ``(a, b)`` edges, labelling each node with its component's smallest node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(_to_int_list(batch["a"]), _to_int_list(batch["b"])):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    labels = [find_root(node) for node in nodes]
    yield pa.record_batch(
        {"node": pa.array(nodes, pa.int64()), "label": pa.array(labels, pa.int64())}
    )


def _to_int_list(values: pa.Array) -> list[int | None]:
    """Convert integers or timestamps to a list of ints, many times faster than ``to_pylist``."""
    numbers = values.cast(pa.int64()).fill_null(0).to_numpy()
    if values.null_count:
        numbers = np.where(
            values.is_null().to_numpy(zero_copy_only=False), None, numbers
        )
    return numbers.tolist()


def _iter_positions(values: pa.StructArray) -> Iterator[tuple[int, int]]:
    return zip(_to_int_list(values.field("ts")), _to_int_list(values.field("seq")))


def _money_to_units(amounts: pa.Array) -> list[int | None]:
    """Convert decimal amounts to exact unscaled integers. The largest amounts overflow int64 and need a fallback."""
    units = amounts.view(_UNITS_TYPE)
    try:
        return _to_int_list(units)
    except pa.ArrowInvalid:
        return [None if unit is None else int(unit) for unit in units.to_pylist()]


def _units_to_money(units: list[int | None]) -> pa.Array:
    try:
        return pa.array(units, pa.int64()).cast(_UNITS_TYPE).view(_MONEY_TYPE)
    except OverflowError:
        return pa.array(units, _UNITS_TYPE).view(_MONEY_TYPE)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
