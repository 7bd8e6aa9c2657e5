"""Builders for small test tables. All people, places and products in the tests are fictional."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from lotwise.settings import Settings
from lotwise.sources.schemas import SCHEMAS


def november_datetime(day: int, *time_parts: int) -> datetime:
    return datetime(2023, 11, day, *time_parts)


def amount(value: str | int | Decimal | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Omitted columns are null."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table_name]]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to ``folder``. Omitted tables are empty, except ``threshold``, which gets default settings."""
    rows_by_table = {"threshold": [asdict(Settings())], **rows_by_table}
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def product(
    product_id: int,
    list_price: str = "101.24",
    make_flag: bool = True,
    **columns: object,
) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "make_flag": make_flag,
        "list_price": amount(list_price),
        "standard_cost": amount(10),
        "sell_start_date": datetime(2020, 1, 1),
        **columns,
    }


def stock(product_id: int, quantity: int = 10, location_code: int = 6) -> dict:
    return {
        "product_id": product_id,
        "location_code": location_code,
        "quantity": quantity,
    }


def auction(
    auction_id: int, product_id: int | None, opening: str = "50.62", **columns: object
) -> dict:
    return {
        "auction_id": auction_id,
        "product_id": product_id,
        "start_date": november_datetime(13),
        "expire_date": november_datetime(20),
        "initial_bid_price": amount(opening),
        "status": "Active",
        **columns,
    }


def bid(
    bid_id: int,
    auction_id: int,
    value: str | int,
    customer_id: int = 1,
    at: datetime = november_datetime(13),
) -> dict:
    return {
        "bid_id": bid_id,
        "customer_id": customer_id,
        "auction_id": auction_id,
        "bid_amount": amount(value),
        "bid_date": at,
    }


def call(
    seq: int,
    ts: datetime,
    kind: str,
    product_id: int | None = None,
    value: str | int | None = None,
    **columns: object,
) -> dict:
    """Build a call row. By default it has no arrival delay, and bids come from customer 1."""
    return {
        "seq": seq,
        "ts": ts,
        "received_at": ts,
        "kind": kind,
        "product_id": product_id,
        "customer_id": 1 if kind == "bid" else None,
        "amount": amount(value),
        **columns,
    }
