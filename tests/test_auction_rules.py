"""Test auction business rules against manually calculated results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lotwise.operators import calls, history
from lotwise.queries.trials import dry_run_campaign
from lotwise.settings import Settings
from tests.building import amount, auction, bid, call, november_datetime, product, stock
from tests.comparing import collect_sorted_rows

CUSTOMERS = [{"customer_id": customer_id} for customer_id in (1, 2, 3, 4, 100)]
CAMPAIGN_WINDOW = {
    "start_time": november_datetime(11),
    "end_time": november_datetime(30),
}


def collect_call_results(campaign) -> dict[int, str | Decimal]:
    """Map each call's ``seq`` to its final amount, or to its outcome if the amount is null."""
    rows = campaign.outcomes.collect()
    return {
        row.seq: row.outcome if row.final_amount is None else row.final_amount
        for row in rows
    }


@pytest.fixture
def small_campaign(tables_of):
    before_campaign = november_datetime(1)
    past_date = datetime(2023, 8, 5)
    products = [
        product(2, "0", make_flag=False),
        product(518, "147.14"),
        product(709, sell_end_date=past_date),
        product(907, "106.50", make_flag=False),
        product(995, "101.24"),
        product(996, "121.49"),
    ]
    commands = [
        call(1, before_campaign, "add", 2),
        call(2, before_campaign, "add", 709),
        call(3, before_campaign, "add", 2),
        call(4, before_campaign, "add", 518, 100, expire_date=past_date),
        call(5, before_campaign, "add", 996, 100, expire_date=past_date),
        call(6, before_campaign, "add", 907, 100, expire_date=november_datetime(28)),
        call(7, before_campaign, "add", 996, 150, expire_date=november_datetime(20)),
        call(8, before_campaign, "add", 995, 50, expire_date=november_datetime(20)),
        call(9, november_datetime(14), "bid", 995),
        call(10, november_datetime(27), "bid", 907),
        call(11, november_datetime(14), "bid", 995, 4_000_000, customer_id=2),
        call(12, november_datetime(14), "bid", 995, 40, customer_id=3),
        call(13, november_datetime(14), "bid", 995, 80, customer_id=4),
        call(14, november_datetime(14), "bid", 518, 2, customer_id=4),
        call(15, november_datetime(14), "bid", 518, 4000, customer_id=4),
        call(16, november_datetime(15), "cancel", 996),
        call(17, november_datetime(15), "cancel", 500),
        call(
            18,
            november_datetime(15),
            "history",
            customer_id=1,
            active=True,
            **CAMPAIGN_WINDOW,
        ),
        call(
            19,
            november_datetime(15),
            "history",
            customer_id=100,
            active=True,
            **CAMPAIGN_WINDOW,
        ),
        call(20, november_datetime(27), "close"),
        call(
            21,
            november_datetime(28),
            "history",
            customer_id=1,
            active=True,
            **CAMPAIGN_WINDOW,
        ),
        call(
            22,
            november_datetime(28),
            "history",
            customer_id=1,
            active=False,
            **CAMPAIGN_WINDOW,
        ),
        call(23, november_datetime(28), "history", customer_id=1, **CAMPAIGN_WINDOW),
        call(24, november_datetime(13), "history", customer_id=1, **CAMPAIGN_WINDOW),
    ]
    inventory = [stock(row["product_id"]) for row in products]
    return tables_of(
        product=products,
        inventory=inventory,
        customer_account=CUSTOMERS,
        commands=commands,
    )


def test_campaign_end_to_end(small_campaign):
    campaign = dry_run_campaign(small_campaign).materialized()
    assert collect_call_results(campaign) == {
        1: amount("0"),
        2: "PRODUCT_UNAVAILABLE",
        3: "ALREADY_LISTED",
        4: "EXPIRY_BEFORE_CAMPAIGN",
        5: "EXPIRY_BEFORE_CAMPAIGN",
        6: amount("100"),
        7: amount("121.44"),
        8: amount("50.62"),
        9: amount("50.62"),
        10: "AUCTION_UNAVAILABLE",
        11: "BID_ABOVE_CAP",
        12: "BID_TOO_LOW",
        13: amount("80"),
        14: "AUCTION_UNAVAILABLE",
        15: "AUCTION_UNAVAILABLE",
        16: "ACCEPTED",
        17: "NOT_IN_AUCTION",
        20: "ACCEPTED",
    }
    assert collect_sorted_rows(campaign.auctions().drop("initial_bid_price")) == [
        (
            1,
            2,
            november_datetime(13),
            november_datetime(20),
            november_datetime(27),
            "Closed",
            None,
        ),
        (6, 907, november_datetime(13), november_datetime(28), None, "Active", None),
        (
            7,
            996,
            november_datetime(13),
            november_datetime(20),
            november_datetime(15),
            "Cancelled",
            None,
        ),
        (
            8,
            995,
            november_datetime(13),
            november_datetime(20),
            november_datetime(27),
            "Closed",
            13,
        ),
    ]
    history_df = history.bid_history_as_of(
        calls.requests(small_campaign.commands, "history"), campaign
    )
    assert collect_sorted_rows(history_df, "seq", "outcome", "bid_id") == [
        (18, "LISTED", 9),
        (19, "NEVER_BID", None),
        (21, "EMPTY", None),
        (22, "LISTED", 9),
        (23, "LISTED", 9),
        (24, "NEVER_BID", None),
    ]


def test_auction_closes_when_expiry_is_clamped(small_campaign):
    auctions_df = (
        dry_run_campaign(small_campaign, Settings(clamp_expiry=True))
        .auctions()
        .where("auction_id = 6")
    )
    assert collect_sorted_rows(auctions_df, "expire_date", "status") == [
        (november_datetime(26, 23, 59, 59), "Closed")
    ]


def assert_case_results(tables_of, settings: Settings, cases: dict[str, dict]) -> None:
    """Run independent cases in a single command log and assert the result of each step.

    Each case uses its own product, with a default floor of 50.62 and cap of 101.24. A case defines ``steps`` of
    (timestamp, kind, amount, expected result[, extra call columns]), and may start from an Active auction with an
    ``opening`` price and a ``high`` bid.
    """
    rows = {"product": [], "inventory": [], "auctions": [], "bids": [], "commands": []}
    expected = {}
    for case_id, (case_name, case) in enumerate(cases.items(), 1):
        rows["product"].append(product(case_id, case.get("list_price", "101.24")))
        rows["inventory"].append(stock(case_id, location_code=case.get("location", 6)))
        rows["auctions"] += (
            [auction(case_id, case_id, case["opening"])] if "opening" in case else []
        )
        rows["bids"] += [bid(case_id, case_id, case["high"])] if "high" in case else []
        for seq, (ts, kind, value, result, *extra_cols) in enumerate(
            case["steps"], case_id * 100
        ):
            rows["commands"].append(
                call(
                    seq,
                    ts,
                    kind,
                    case_id,
                    value,
                    **(extra_cols[0] if extra_cols else {}),
                )
            )
            expected[case_name, seq] = result if result[0].isalpha() else amount(result)
    actual = collect_call_results(
        dry_run_campaign(tables_of(customer_account=CUSTOMERS, **rows), settings)
    )
    assert {(case_name, seq): actual[seq] for case_name, seq in expected} == expected


def bids(*bid_specs: tuple) -> list[tuple]:
    return [(november_datetime(14), "bid", *bid_spec) for bid_spec in bid_specs]


def test_bidding_edge_cases(tables_of):
    cases = {
        "a stated first bid is never stored": {
            "opening": "50.62",
            "steps": bids(
                (50, "BID_TOO_LOW"),
                (60, "FIRST_BID_IGNORED"),
                (200, "FIRST_BID_IGNORED"),
            ),
        },
        "only accepted bids raise the bar": {
            "opening": "50.62",
            "steps": bids(
                (None, "50.62"),
                ("50.65", "BID_TOO_LOW"),
                ("50.67", "50.67"),
                (None, "50.72"),
            ),
        },
        "an automatic bid respects the cap": {
            "list_price": "10",
            "opening": "5",
            "high": "9.96",
            "steps": bids((None, "BID_ABOVE_CAP")),
        },
        "a bid may equal the cap": {
            "opening": "101.19",
            "steps": bids(
                (None, "101.19"),
                (None, "101.24"),
                (None, "BID_ABOVE_CAP"),
                ("101.28", "BID_TOO_LOW"),
            ),
        },
        "the largest amount is judged exactly": {
            "list_price": "999999999999999.9999",
            "opening": "1",
            "steps": bids(
                (None, "1"),
                ("999999999999999.9499", "999999999999999.9499"),
                (None, "999999999999999.9999"),
            ),
        },
        "start and expiry are included": {
            "opening": "50.62",
            "steps": [
                (november_datetime(12), "bid", None, "TOO_EARLY"),
                (november_datetime(13), "bid", None, "50.62"),
                (november_datetime(20), "bid", None, "50.67"),
                (
                    november_datetime(20) + timedelta(microseconds=1),
                    "bid",
                    None,
                    "AUCTION_UNAVAILABLE",
                ),
            ],
        },
        "the customer is checked first": {
            "steps": bids(
                (None, "UNKNOWN_CUSTOMER", {"customer_id": 9}),
                (None, "UNKNOWN_CUSTOMER", {"customer_id": None}),
            )
        },
    }
    assert_case_results(tables_of, Settings(), cases)


def test_add_close_and_cancel_edge_cases(tables_of):
    ts = november_datetime(15)
    cases = {
        "an opening price may equal the cap": {
            "steps": [(ts, "add", "101.24", "101.24")]
        },
        "one above the cap leaves room for a raise": {
            "steps": [(ts, "add", "101.25", "101.19")]
        },
        "a free product can open below zero": {
            "list_price": "0",
            "steps": [(ts, "add", 1, "-0.05")],
        },
        "the last second of the campaign": {
            "steps": [(november_datetime(26, 23, 59, 59), "add", None, "50.62")]
        },
        "after the campaign": {
            "steps": [(november_datetime(27), "add", None, "CAMPAIGN_OVER")]
        },
        "a refused add does not block the next": {
            "steps": [
                (
                    ts,
                    "add",
                    None,
                    "EXPIRY_IN_PAST",
                    {"expire_date": november_datetime(14)},
                ),
                (ts, "add", None, "50.62", {"expire_date": ts}),
                (
                    ts,
                    "add",
                    None,
                    "ALREADY_LISTED",
                    {"expire_date": november_datetime(14)},
                ),
            ]
        },
        "stock elsewhere does not count": {
            "location": 2,
            "steps": [(ts, "add", None, "PRODUCT_UNAVAILABLE")],
        },
        "only a close after the expiry frees the product": {
            "opening": "60",
            "high": "70",
            "steps": [
                (november_datetime(20), "close", None, "ACCEPTED"),
                (november_datetime(21), "add", None, "ALREADY_LISTED"),
                (november_datetime(21), "close", None, "ACCEPTED"),
                (november_datetime(21), "add", None, "50.62"),
                (november_datetime(21), "bid", None, "50.62"),
            ],
        },
        "cancel twice": {
            "opening": "60",
            "steps": [
                (ts, "cancel", None, "ACCEPTED"),
                (ts, "cancel", None, "NOT_IN_AUCTION"),
            ],
        },
    }
    assert_case_results(tables_of, Settings(), cases)


def test_bidding_with_explicit_first_bid_enabled_and_low_price_cap(tables_of):
    cases = {
        "stated first bids": {
            "opening": "30",
            "steps": bids((29, "BID_TOO_LOW"), (41, "BID_ABOVE_CAP"), (35, "35")),
        },
        "the default opening price skips the cap": {
            "steps": [
                (november_datetime(13), "add", None, "50.62"),
                *bids((None, "BID_ABOVE_CAP")),
            ]
        },
    }
    assert_case_results(
        tables_of,
        replace(Settings(), max_price_ratio=0.4, accept_explicit_first_bid=True),
        cases,
    )
