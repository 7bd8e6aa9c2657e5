"""Declared schemas for the retail tables, the auction tables and the command log."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lotwise.functions.money import MONEY

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def _table(optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


RETAIL_SCHEMAS = {
    "product": _table(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        make_flag=FLAG,
        list_price=MONEY,
        standard_cost=MONEY,
        sell_start_date=TIME,
        sell_end_date=TIME,
        discontinued_date=TIME,
        optional=("category", "sell_end_date", "discontinued_date"),
    ),
    "inventory": _table(
        product_id=ID, location_code=INT, shelf=TEXT, quantity=INT, optional=("shelf",)
    ),
    "customer_account": _table(
        customer_id=ID, person_id=ID, store_id=ID, optional=("person_id", "store_id")
    ),
    "entity_address": _table(business_entity_id=ID, address_id=ID, address_type=TEXT),
    "address": _table(
        address_id=ID,
        address_line=TEXT,
        city=TEXT,
        state_province_id=ID,
        postal_code=TEXT,
        optional=("city",),
    ),
    "state_province": _table(
        state_province_id=ID, state_name=TEXT, country_region_code=TEXT
    ),
    "order_header": _table(
        sales_order_id=ID,
        customer_id=ID,
        order_date=TIME,
        status=INT,
        sub_total=MONEY,
        remark=TEXT,
        optional=("remark",),
    ),
    "order_detail": _table(
        order_detail_id=ID,
        sales_order_id=ID,
        product_id=ID,
        order_qty=INT,
        unit_price=MONEY,
        unit_price_discount=MONEY,
    ),
}

AUCTIONS = _table(
    auction_id=ID,
    product_id=ID,
    start_date=TIME,
    expire_date=TIME,
    end_date=TIME,
    initial_bid_price=MONEY,
    status=TEXT,
    winner_bid=ID,
    optional=("product_id", "end_date", "winner_bid"),
)
BIDS = _table(bid_id=ID, customer_id=ID, auction_id=ID, bid_amount=MONEY, bid_date=TIME)
THRESHOLD = _table(
    threshold_id=ID,
    min_increase=MONEY,
    max_price_ratio=DoubleType(),
    campaign_start=TIME,
    campaign_end=TIME,
)
STATE_SCHEMAS = {"auctions": AUCTIONS, "bids": BIDS, "threshold": THRESHOLD}

_COMMAND_ARGUMENTS = {
    "product_id": ID,
    "customer_id": ID,
    "amount": MONEY,
    "expire_date": TIME,
    "start_time": TIME,
    "end_time": TIME,
    "active": FLAG,
    "remark": TEXT,
}
COMMANDS = _table(
    seq=ID,
    ts=TIME,
    received_at=TIME,
    kind=TEXT,
    **_COMMAND_ARGUMENTS,
    optional=tuple(_COMMAND_ARGUMENTS),
)

SCHEMAS = {**RETAIL_SCHEMAS, **STATE_SCHEMAS, "commands": COMMANDS}
