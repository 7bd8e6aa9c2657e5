"""Test campaign processing against the sequential reference simulator."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lotwise.operators import bidding, campaign
from lotwise.queries import campaign as queries
from lotwise.settings import Settings
from lotwise.sources.tables import Tables
from tests.building import auction, bid, call, november_datetime, product, stock
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.messy import generate_messy_tables
from tests.one_at_a_time import SequentialAuctionSimulator

OUTCOME_COLUMNS = ("seq", "outcome", "auction_id", "final_amount")
SETTINGS_VARIANTS = {
    "default": Settings(),
    "documented": Settings(max_price_ratio=0.8333).as_documented(),
    "no least raise": Settings(min_increase=Decimal(0)),
    "negative least raise": Settings(
        min_increase=Decimal("-0.02"), accept_explicit_first_bid=True
    ),
}


def assert_campaign_matches_simulator(tables, rows, settings) -> None:
    expected = SequentialAuctionSimulator(rows, settings)
    commands_df = tables.commands.repartition(5)
    result = campaign.apply_commands(
        commands_df, tables.auctions, tables.bids, tables, settings
    ).materialized()
    assert_same_rows(
        collect_sorted_rows(result.outcomes, *OUTCOME_COLUMNS), expected.outcome_rows()
    )
    assert_same_rows(collect_sorted_rows(result.auctions()), expected.auction_rows())
    assert_same_rows(collect_sorted_rows(result.bids()), expected.bid_rows())


@pytest.mark.parametrize(("seed", "name"), list(enumerate(SETTINGS_VARIANTS)))
def test_campaign_matches_simulator(tables_of, seed, name):
    rows = generate_messy_tables(seed)
    assert_campaign_matches_simulator(tables_of(**rows), rows, SETTINGS_VARIANTS[name])


def test_campaign_matches_simulator_when_hot_keys_are_split(tables_of, as_if_large):
    rows = generate_messy_tables(seed=7)
    assert_campaign_matches_simulator(tables_of(**rows), rows, Settings())


def test_campaign_matches_simulator_after_task_retries(spark, messy):
    @F.udf("boolean", useArrow=False)
    def fail_once(seq: int) -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")
        return True

    flaky_df = Tables(spark, messy).commands.where(fail_once("seq"))
    assert_campaign_matches_simulator(
        Tables(spark, messy, commands=flaky_df), generate_messy_tables(1), Settings()
    )


def test_duplicate_bid_commands_are_deduplicated(tables_of, as_if_large):
    rows = generate_small_increment_bids(seed=0)
    auto_bid = next(row for row in reversed(rows["commands"]) if row["amount"] is None)
    rows["commands"] += [auto_bid] * 1200
    assert_campaign_matches_simulator(tables_of(**rows), rows, Settings())


def test_messy_log_covers_all_outcomes():
    outcomes = {
        outcome
        for outcome, _, _ in SequentialAuctionSimulator(
            generate_messy_tables(1), Settings()
        ).outcomes.values()
    }
    assert len(outcomes) == 13


def generate_small_increment_bids(seed: int) -> dict[str, list[dict]]:
    """Generate high-volume auctions with bids rising by at most the minimum increment, in bursts sharing a ``ts``."""
    rng = Random(seed)
    rows = {"product": [], "auctions": [], "commands": []}
    for product_id, auto_bid_rate in enumerate([0.0, 0.01, 0.05, 0.2, 0.5, 0.9], 1):
        rows["product"] += (
            [product(product_id, rng.choice(["3", "6", "500"]))]
            if product_id != 4
            else []
        )
        rows["auctions"].append(auction(product_id, product_id, "1.00"))
        price = Decimal("0.80")
        for i in range(400):
            is_auto_bid = rng.random() < auto_bid_rate
            price += (
                Decimal("0.05")
                if is_auto_bid
                else rng.choice([-2, 0, 1, 1, 2, 3, 4, 5]) * Decimal("0.01")
            )
            ts = november_datetime(14) + timedelta(seconds=i // 150)
            rows["commands"].append(
                call(
                    product_id * 1000 + i,
                    ts,
                    "bid",
                    product_id,
                    None if is_auto_bid else price,
                )
            )
    return {
        **rows,
        "bids": [bid(1, 1, "1.00")],
        "inventory": [stock(1)],
        "customer_account": [{"customer_id": 1}],
    }


@pytest.mark.parametrize(("seed", "name"), list(enumerate(SETTINGS_VARIANTS)))
def test_small_increment_bids_match_simulator_across_slices(
    tables_of, as_if_large, seed, name
):
    rows = generate_small_increment_bids(seed)
    tables = tables_of(**rows)
    evaluated_df = bidding.evaluate_bids(
        tables.commands, tables.auctions, tables.bids, tables, SETTINGS_VARIANTS[name]
    )
    expected = SequentialAuctionSimulator(rows, SETTINGS_VARIANTS[name]).outcome_rows()
    assert_same_rows(
        collect_sorted_rows(evaluated_df, "seq", "outcome", "auction_id", "bid_amount"),
        expected,
    )


def test_rejection_report_has_reason_for_every_rejected_call(spark, messy):
    report = queries.rejection_report(spark, messy).collect()
    outcomes = SequentialAuctionSimulator(
        generate_messy_tables(1), Settings()
    ).outcome_rows()
    expected = [
        (seq, outcome) for seq, outcome, _, _ in outcomes if outcome != "ACCEPTED"
    ]
    assert_same_rows([(row.seq, row.outcome) for row in report], expected)
    reasons = {(row.outcome, row.reason) for row in report}
    assert len(reasons) == len({reason for _, reason in reasons if reason}) == 12
    assert "2023-11-13 00:00:00" in dict(reasons)["EXPIRY_BEFORE_CAMPAIGN"]


def test_rejections_include_history_calls(spark, tables_of):
    commands = [
        call(10, november_datetime(14), "history", customer_id=1),
        call(11, november_datetime(14), "history", customer_id=2),
    ]
    tables = tables_of(
        commands=[*commands, call(12, november_datetime(14), "cancel", 5)],
        bids=[bid(1, 1, 5)],
    )
    rejected_df = queries.rejections(spark, tables.folder).where("reason IS NOT NULL")
    assert collect_sorted_rows(rejected_df, "seq", "outcome") == [
        (11, "NEVER_BID"),
        (12, "NOT_IN_AUCTION"),
    ]


def resume_simulation(
    simulator: SequentialAuctionSimulator,
    rows: dict,
    commands: list[dict],
    settings: Settings,
) -> SequentialAuctionSimulator:
    return SequentialAuctionSimulator(
        {
            **rows,
            "auctions": simulator.auctions,
            "bids": simulator.bids,
            "commands": commands,
        },
        settings,
    )


def test_rescheduled_campaign_matches_simulator(spark, messy):
    rows = generate_messy_tables(1)
    changed_at = november_datetime(15)
    new_settings = Settings(
        campaign_start=november_datetime(16), campaign_end=november_datetime(29)
    )
    before = SequentialAuctionSimulator(
        {
            **rows,
            "commands": [row for row in rows["commands"] if row["ts"] < changed_at],
        },
        Settings(),
    )
    after = resume_simulation(
        before,
        rows,
        [row for row in rows["commands"] if row["ts"] >= changed_at],
        new_settings,
    )
    result_df = queries.reschedule_campaign(
        spark, messy, changed_at, new_settings.campaign_start, new_settings.campaign_end
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *OUTCOME_COLUMNS),
        before.outcome_rows() + after.outcome_rows(),
    )


def test_rejections_across_jobs_match_simulator(spark, messy):
    rows = generate_messy_tables(1)
    cutover_at = november_datetime(18)
    simulator = SequentialAuctionSimulator(
        {
            **rows,
            "commands": [row for row in rows["commands"] if row["ts"] < cutover_at],
        },
        Settings(),
    )
    expected = {
        (seq, "apply_commands", outcome)
        for seq, outcome, _, _ in simulator.outcome_rows()
    }
    for job, kind in (
        ("add_listings", "add"),
        ("place_bids", "bid"),
        ("cancel_auctions", "cancel"),
    ):
        job_commands = [
            row
            for row in rows["commands"]
            if row["ts"] >= cutover_at and row["kind"] == kind
        ]
        simulator = resume_simulation(simulator, rows, job_commands, Settings())
        expected |= {
            (seq, job, outcome) for seq, outcome, _, _ in simulator.outcome_rows()
        }
    for request in (row for row in rows["commands"] if row["kind"] == "history"):
        is_post_cutover, sort_key = request["ts"] >= cutover_at, (
            request["ts"],
            request["seq"],
        )
        new_bids = [
            row
            for row in simulator.bids[len(rows["bids"]) :]
            if is_post_cutover or (row["bid_date"], row["bid_id"]) < sort_key
        ]
        if request["customer_id"] not in {
            row["customer_id"] for row in rows["bids"] + new_bids
        }:
            expected.add(
                (
                    request["seq"],
                    "bid_history" if is_post_cutover else "apply_commands",
                    "NEVER_BID",
                )
            )
    actual = collect_sorted_rows(
        queries.store_refusals(spark, messy, cutover_at), "seq", "job", "outcome"
    )
    assert actual == sorted(row for row in expected if row[2] != "ACCEPTED")
