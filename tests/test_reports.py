"""Tests for reports, using small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from lotwise.queries import audits, bidders, bidding, campaign
from tests.building import amount, auction, bid, call, november_datetime, product, stock
from tests.comparing import collect_sorted_rows


@pytest.fixture
def folder_of(tables_of):
    """Return a factory for data folders with products 1 to 4 in stock, customers 1 and 2, and the given rows."""
    base_tables = {
        "product": [product(product_id) for product_id in range(1, 5)],
        "inventory": [stock(product_id) for product_id in range(1, 5)],
        "customer_account": [{"customer_id": 1}, {"customer_id": 2}],
    }
    return lambda **rows_by_table: tables_of(**{**base_tables, **rows_by_table}).folder


def test_blocked_relistings_counts_only_adds_that_would_succeed_after_close(
    spark, folder_of
):
    expired = {"expire_date": november_datetime(14)}
    auctions = [
        auction(1, 1, **expired),
        auction(2, 2),
        auction(3, 2, **expired),
        auction(4, 3, **expired),
    ]
    commands = [
        call(10, november_datetime(14), "add", 1),
        call(11, november_datetime(15), "add", 1, expire_date=november_datetime(14)),
        call(12, november_datetime(15), "add", 1, expire_date=november_datetime(1)),
        call(13, november_datetime(16), "add", 1),
        call(14, november_datetime(17), "add", 1),
        call(15, november_datetime(18), "cancel", 1),
        call(16, november_datetime(16), "add", 2),
        call(17, november_datetime(21), "add", 2),
        call(18, november_datetime(27), "add", 3),
    ]
    assert collect_sorted_rows(
        campaign.blocked_relistings(
            spark, folder_of(auctions=auctions, commands=commands)
        )
    ) == [
        (1, 1, november_datetime(14), november_datetime(18), 2, november_datetime(16)),
        (3, 2, november_datetime(14), None, 1, november_datetime(21)),
    ]


def test_history_request_is_not_rejected_after_accepted_bid(spark, folder_of):
    commands = [
        call(10, november_datetime(14), "history", customer_id=1),
        call(11, november_datetime(14), "bid", 1),
        call(12, november_datetime(14), "history", customer_id=1),
        call(13, november_datetime(15), "bid", 1, 1, customer_id=2),
        call(14, november_datetime(16), "history", customer_id=2),
    ]
    rejections_df = campaign.rejections(
        spark, folder_of(auctions=[auction(1, 1)], commands=commands)
    )
    assert collect_sorted_rows(rejections_df, "seq", "outcome") == [
        (10, "NEVER_BID"),
        (13, "BID_TOO_LOW"),
        (14, "NEVER_BID"),
    ]


def test_each_store_job_reports_rejections_with_original_command_ids(spark, folder_of):
    early = november_datetime(14)
    late = november_datetime(25)
    commands = [
        call(10, early, "history", 4, customer_id=1),
        call(11, early, "cancel", 1),
        call(20, late, "history", customer_id=1),
        call(21, late, "history", customer_id=2),
        call(22, late, "add", 1),
        call(23, late, "add", 1, customer_id=2),
        call(24, late, "bid", 1, 70),
        call(25, late, "bid", 1),
        call(26, late, "cancel", 2, customer_id=1),
        call(27, late, "ping"),
    ]
    rejections_df = campaign.store_refusals(spark, folder_of(commands=commands * 2))
    assert collect_sorted_rows(rejections_df.where("reason != ''").drop("reason")) == [
        (10, "apply_commands", early, "history", 4, 1, "NEVER_BID"),
        (11, "apply_commands", early, "cancel", 1, None, "NOT_IN_AUCTION"),
        (21, "bid_history", late, "history", None, 2, "NEVER_BID"),
        (23, "add_listings", late, "add", 1, 2, "ALREADY_LISTED"),
        (24, "place_bids", late, "bid", 1, 1, "FIRST_BID_IGNORED"),
        (26, "cancel_auctions", late, "cancel", 2, 1, "NOT_IN_AUCTION"),
    ]


def test_rescheduled_campaign_applies_to_later_commands_and_preserves_existing_auctions(
    spark, folder_of
):
    commands = [
        call(10, november_datetime(11), "add", 1),
        call(11, november_datetime(12), "add", 2),
        call(12, november_datetime(14), "bid", 1),
        call(13, november_datetime(14), "bid", 2),
        call(14, november_datetime(28), "add", 3, expire_date=november_datetime(30)),
        call(15, november_datetime(30), "bid", 3),
    ]
    opening_price = Decimal("50.62")
    assert collect_sorted_rows(
        campaign.reschedule_campaign(spark, folder_of(commands=commands))
    ) == [
        (
            10,
            "add",
            "ACCEPTED",
            10,
            opening_price,
            november_datetime(13),
            november_datetime(20),
        ),
        (
            11,
            "add",
            "ACCEPTED",
            11,
            opening_price,
            november_datetime(16),
            november_datetime(23),
        ),
        (12, "bid", "ACCEPTED", 10, opening_price, None, None),
        (13, "bid", "TOO_EARLY", None, None, None, None),
        (
            14,
            "add",
            "ACCEPTED",
            14,
            opening_price,
            november_datetime(28),
            november_datetime(30),
        ),
        (15, "bid", "AUCTION_UNAVAILABLE", None, None, None, None),
    ]


def test_campaign_results_count_sales_by_close_date(spark, folder_of):
    auctions = [auction(1, 1), auction(2, 2), auction(3, 3), auction(4, 99)]
    bids = [bid(5, 1, 60), bid(6, 3, 90), bid(7, 4, 55)]
    commands = [
        call(10, november_datetime(14), "bid", 1, 70),
        call(11, november_datetime(15), "cancel", 3),
        call(12, november_datetime(21), "close"),
    ]
    result_df = campaign.campaign_results(
        spark, folder_of(auctions=auctions, bids=bids, commands=commands)
    )
    assert collect_sorted_rows(result_df) == [
        (date(2023, 11, 15), 1, 0, 0, 0, 0),
        (date(2023, 11, 21), 0, 3, 2, 70 + 55, 70 - 10),
    ]


def test_dropping_late_bid_changes_next_bid_outcome(spark, folder_of):
    late_bid = call(
        10,
        november_datetime(14),
        "bid",
        1,
        received_at=november_datetime(14) + timedelta(minutes=11),
    )
    commands = [
        late_bid,
        call(11, november_datetime(15), "bid", 1, 60),
        call(12, november_datetime(15), "cancel", 2),
    ]
    assert collect_sorted_rows(
        campaign.late_call_impact(
            spark, folder_of(auctions=[auction(1, 1)], commands=commands)
        )
    ) == [
        (10, "bid", "ACCEPTED", Decimal("50.62"), None, None),
        (11, "bid", "ACCEPTED", 60, "FIRST_BID_IGNORED", None),
    ]


def test_bid_amount_check_requires_existing_auction(spark, folder_of):
    commands = [
        call(10, november_datetime(14), "bid", 1),
        call(11, november_datetime(14), "bid", 2),
    ]
    result_df = bidding.check_bid_amount(
        spark, folder_of(auctions=[auction(1, 1)], commands=commands)
    )
    assert collect_sorted_rows(result_df) == [
        (10, 1, None),
        (11, None, "AUCTION_UNAVAILABLE"),
    ]


def test_winner_invoices_use_store_billing_address_or_null(spark, folder_of):
    def make_sold_auction(auction_id: int, winner_bid: int) -> dict:
        return auction(
            auction_id,
            auction_id,
            status="Closed",
            end_date=november_datetime(21),
            winner_bid=winner_bid,
        )

    address_links = [
        (7, 1, "invoice"),
        (8, 2, "office"),
        (8, 3, "invoice"),
        (8, 4, "invoice"),
    ]
    folder = folder_of(
        auctions=[
            make_sold_auction(1, 11),
            make_sold_auction(2, 12),
            make_sold_auction(3, 11),
        ],
        bids=[bid(11, 1, 60), bid(12, 2, 70, customer_id=2)],
        customer_account=[
            {"customer_id": 1, "person_id": 7, "store_id": 8},
            {"customer_id": 2, "person_id": 9},
        ],
        entity_address=[
            dict(zip(("business_entity_id", "address_id", "address_type"), link))
            for link in address_links
        ],
        address=[
            {
                "address_id": n,
                "address_line": f"{n} Road",
                "postal_code": "0",
                "city": "Town",
            }
            for n in range(5)
        ],
    )
    assert collect_sorted_rows(bidders.winner_invoices(spark, folder)) == [
        (1, 1, 1, november_datetime(21), 60, 3, "3 Road", "0", "Town"),
        (2, 2, 2, november_datetime(21), 70, None, None, None, None),
    ]


def test_duplicate_bids_require_same_customer_auction_and_amount(spark, folder_of):
    bids = [
        bid(5, 1, 60),
        bid(4, 1, 60, at=november_datetime(14)),
        bid(6, 1, 61),
        bid(7, 2, 60),
        bid(8, 1, 60, customer_id=2),
    ]
    assert collect_sorted_rows(audits.repeated_bids(spark, folder_of(bids=bids))) == [
        (1, 1, 60, 2, 4, november_datetime(13), november_datetime(14))
    ]


def test_order_total_audit_allows_one_cent_tolerance(spark, folder_of):
    totals = {1: "28.51", 2: "28.52", 3: "5"}
    line_item = {
        "order_qty": 3,
        "unit_price": amount(10),
        "unit_price_discount": amount("0.05"),
    }
    folder = folder_of(
        order_header=[
            {"sales_order_id": n, "customer_id": 1, "sub_total": amount(totals[n])}
            for n in totals
        ],
        order_detail=[{"sales_order_id": n, **line_item} for n in (1, 2)],
    )
    mismatches = collect_sorted_rows(
        audits.order_total_audit(spark, folder),
        "sales_order_id",
        "line_count",
        "line_total",
        "difference",
    )
    assert mismatches == [(2, 1, Decimal("28.50"), Decimal("0.02")), (3, 0, 0, 5)]
