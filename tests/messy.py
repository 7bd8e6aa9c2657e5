"""Synthetic tables with low-cardinality values, so ties, boundary values and orphaned foreign keys are common.

The data is skewed: one product, auction, customer and order each account for about a third of the referencing rows.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import november_datetime

CITIES = [
    *(f"Town {number}" for number in range(60)),
    *(
        "Alder",
        "alder",
        "Alder ",
        " ALDER",
        "",
        "  ",
        "Évry",
        unicodedata.normalize("NFD", "Évry"),
        "\U0001d400ton",
    ),
]
PRICES = ("0", "1.0001", "2.00", "4.10", "10.30", "40.00")
CENT = Decimal("0.01")


def generate_messy_tables(seed: int, num_commands: int = 2500) -> dict[str, list[dict]]:
    """Generate rows for every table except ``threshold``."""
    rng = Random(seed)
    products = _generate_products(rng)
    auctions = _generate_auctions(rng)
    bids = _generate_bids(rng, auctions)
    return {
        "product": products,
        "inventory": _generate_inventory(rng),
        "auctions": auctions,
        "bids": bids,
        "commands": _generate_commands(rng, products, num_commands),
        **_generate_customers(rng),
        **_generate_orders(rng),
    }


def _random_skewed_int(rng: Random, max_value: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_value)


def _value_or_null(rng: Random, value: object, non_null_prob: float = 0.9) -> object:
    return value if rng.random() < non_null_prob else None


def _generate_products(rng: Random) -> list[dict]:
    return [
        {
            "product_id": product_id,
            "product_name": "Item",
            "category": rng.choice(["Tents", "tents", "Boots", None]),
            "make_flag": rng.random() < 0.5,
            "list_price": Decimal("40.00" if product_id == 1 else rng.choice(PRICES)),
            "standard_cost": Decimal(rng.choice(["0.5001", "1", "3"])),
            "sell_start_date": datetime(2020, 1, 1),
            "sell_end_date": _value_or_null(
                rng, datetime(2030, 1, 1), 0.1 * (product_id > 1)
            ),
            "discontinued_date": _value_or_null(
                rng, datetime(2021, 1, 1), 0.1 * (product_id > 1)
            ),
        }
        for product_id in range(1, 51)
    ]


def _generate_inventory(rng: Random) -> list[dict]:
    rows = [
        {
            "product_id": rng.randint(1, 52),
            "location_code": rng.choice([6, 6, 6, 2]),
            "quantity": quantity,
        }
        for quantity in rng.choices([-1, 0, 1, 2, 30], k=200)
    ]
    return [*rows, *rows[:10], {"product_id": 1, "location_code": 6, "quantity": 40}]


def _generate_auctions(rng: Random) -> list[dict]:
    rows = []
    for auction_id in range(1, 121):
        status = rng.choice(
            ["Active"] * 4 + ["Closed"] * 12 + ["Cancelled"] * 2 + ["ACTIVE", "Closed "]
        )
        is_active = status == "Active"
        start = november_datetime(rng.randint(1, 14)) - timedelta(
            days=0 if is_active else rng.choice([0, 40, 310])
        )
        expiry = start + timedelta(days=rng.randint(-1, 12))
        rows.append(
            {
                "auction_id": auction_id,
                "product_id": _value_or_null(
                    rng, rng.choice([_random_skewed_int(rng, 25)] * 9 + [51])
                ),
                "start_date": start,
                "expire_date": expiry,
                "end_date": _value_or_null(
                    rng,
                    expiry - timedelta(days=rng.randint(-1, 2)),
                    0.1 if is_active else 0.9,
                ),
                "initial_bid_price": Decimal(
                    rng.choice(["-0.05", "1.00", "1.00", "2.05"])
                ),
                "status": status,
            }
        )
    return rows


def _generate_bids(rng: Random, auctions: list[dict]) -> list[dict]:
    rows = []
    for bid_id in rng.sample(range(1000, 3000), 700):
        auction_id = rng.choice([_random_skewed_int(rng, 90)] * 30 + [999])
        auction = auctions[auction_id % len(auctions) - 1]
        time_to_expiry = timedelta(
            minutes=rng.choice([-1, 0, 2, 5, 6, 60, 1440, 4320, 20000])
        )
        rows.append(
            {
                "bid_id": bid_id,
                "customer_id": (
                    _random_skewed_int(rng, 130)
                    if auction_id % 3
                    else 10 + auction_id % 4 * 2 + bid_id % 2
                ),
                "auction_id": auction_id,
                "bid_amount": rng.randint(95, 125) * CENT,
                "bid_date": auction["expire_date"] - time_to_expiry,
            }
        )
        if rng.random() < 0.3:
            auction["winner_bid"] = rng.choice([bid_id] * 8 + [bid_id + 1, 5])
    return rows


def _generate_commands(rng: Random, products: list[dict], count: int) -> list[dict]:
    prices = {row["product_id"]: row["list_price"] for row in products}
    kinds = (
        ["bid"] * 70
        + ["add"] * 14
        + ["history"] * 9
        + ["cancel"] * 2
        + ["close"] * 3
        + ["BID", ""]
    )
    delays = [0] * 12 + [-2000, 5, 10, 10, 10.001, 700]
    rows = []
    for seq in rng.sample(range(10_000, 90_000), count):
        kind = rng.choice(kinds)
        ts = november_datetime(10) + timedelta(
            hours=6 * rng.randint(0, 75), minutes=rng.choice([0, 0, 0, 1, 30, 61])
        )
        product_id = _value_or_null(
            rng, _random_skewed_int(rng, 52 if kind == "bid" else 44), 0.97
        )
        base_price = prices.get(product_id, 2) * rng.choice(
            [Decimal("0.5"), Decimal("0.75"), Decimal("0.75"), 1]
        )
        amount = round(base_price + rng.randint(-3, 30) * CENT, 4)
        start_time = november_datetime(rng.randint(1, 28))
        rows.append(
            {
                "seq": seq,
                "ts": ts,
                "received_at": ts + timedelta(minutes=rng.choice(delays)),
                "kind": kind,
                "product_id": product_id,
                "customer_id": _value_or_null(rng, _random_skewed_int(rng, 130), 0.97),
                "amount": _value_or_null(
                    rng, rng.choice([amount] * 30 + [Decimal(-1), Decimal(0)]), 0.6
                ),
                "expire_date": _value_or_null(
                    rng, ts + timedelta(hours=6 * rng.randint(-1, 8)), 0.8
                ),
                "start_time": _value_or_null(rng, start_time),
                "end_time": _value_or_null(
                    rng, start_time + timedelta(days=rng.randint(-1, 9))
                ),
                "active": rng.choice([True, False, None]),
                "remark": _value_or_null(rng, 'a "note"\nin two lines, for Zoë', 0.05),
            }
        )
    return rows + rng.choices(rows, k=count // 10) if rows else []


def _generate_customers(rng: Random) -> dict[str, list[dict]]:
    entity_addresses = {
        (rng.randint(1, 260), rng.randint(1, 310), rng.choice(["home", "office"]))
        for _ in range(420)
    }
    return {
        "customer_account": [
            {
                "customer_id": customer_id,
                "person_id": _value_or_null(rng, rng.randint(1, 150), 0.85),
                "store_id": _value_or_null(rng, rng.randint(140, 250), 0.5),
            }
            for customer_id in range(1, 121)
        ],
        "entity_address": [
            {
                "business_entity_id": entity_id,
                "address_id": address_id,
                "address_type": address_type,
            }
            for entity_id, address_id, address_type in sorted(entity_addresses)
        ],
        "address": [
            {
                "address_id": address_id,
                "address_line": "1 Test Lane",
                "city": _value_or_null(rng, rng.choice(CITIES), 0.99),
                "state_province_id": rng.choice([1, 1, 2, 2, 3, 4, 5, 99]),
                "postal_code": "00000",
            }
            for address_id in range(1, 301)
        ],
        "state_province": [
            {
                "state_province_id": state_id,
                "state_name": "State",
                "country_region_code": code,
            }
            for state_id, code in enumerate(["US", "US", "US", "CA", "us"], 1)
        ],
    }


def _generate_orders(rng: Random) -> dict[str, list[dict]]:
    latest_date = datetime(2024, 2, 29, 12)
    boundary_dates = [
        datetime(2023, 2, 28, 12),
        datetime(2023, 2, 28, 11),
        datetime(2022, 2, 28, 12),
    ]
    dates = [latest_date, *boundary_dates, datetime(2020, 5, 5)]
    return {
        "order_header": [
            {
                "sales_order_id": order_id,
                "customer_id": _random_skewed_int(rng, 125),
                "order_date": rng.choice(
                    [*dates, *(latest_date - timedelta(days=30 * n) for n in range(28))]
                ),
                "status": rng.choice([1, 2, 3, 4, 5, 5, 5, 6]),
                "sub_total": Decimal(rng.choice([10, 20, 30])),
            }
            for order_id in range(1, 501)
        ],
        "order_detail": [
            {
                "order_detail_id": line_id,
                "sales_order_id": _random_skewed_int(rng, 505),
                "product_id": _random_skewed_int(rng, 52),
                "order_qty": rng.choice([-1, 1, 1, 3]),
                "unit_price": Decimal(rng.choice(PRICES)),
                "unit_price_discount": Decimal(rng.choice(["0", "0.0333", "0.5"])),
            }
            for line_id in range(1, 1501)
        ],
    }
