"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lotwise.cli import main
from lotwise.jobs import auction as jobs
from lotwise.queries import streams_sql
from lotwise.settings import Settings
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.store import init_state_from_tables, read_state
from lotwise.sources.tables import SourceError, Tables
from lotwise.streaming.ordered import BidderSessions, ListingResponse, LiveAuction
from lotwise.streaming.totals import CityMargin, HighBids
from lotwise.streaming.windows import BidBursts, BidTraffic
from tests.building import auction, bid, call, november_datetime, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.messy import generate_messy_tables
from tests.one_at_a_time import SequentialAuctionSimulator

TABLE_ROWS = generate_messy_tables(seed=1)
TEN_MINUTES = timedelta(minutes=10)


def write_feed_file(feed_dir: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to the next numbered Parquet file in the feed directory."""
    file_index = len(list(feed_dir.glob("*.parquet")))
    write_rows(feed_dir / f"{file_index}.parquet", table, rows)
    os.utime(feed_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def split_into_three_batches(table: str) -> list[list[dict]]:
    """Split a table into three batches in arrival order. The command log is split between a command and its duplicate."""
    rows = sorted(
        TABLE_ROWS[table],
        key=lambda row: (row.get("received_at", 0), row.get("seq", 0)),
    )
    split_candidates = [
        index
        for index in range(1, len(rows))
        if table != "commands" or rows[index] == rows[index - 1]
    ]
    boundaries = [
        0,
        split_candidates[len(split_candidates) // 3],
        split_candidates[2 * len(split_candidates) // 3],
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def run_with_crashes(job_type, tables: Tables, table: str, base_dir: Path, monkeypatch):
    """Run a job over three input files, crashing once just after a commit and once just before one."""
    original_commit = Snapshot.commit

    def crash_before_commit(snapshot):
        raise OSError("the machine went away")

    def crash_after_commit(snapshot):
        crash_before_commit(original_commit(snapshot))

    def make_job():
        return job_type(
            tables, str(base_dir / "feed"), str(base_dir / "out"), max_files_per_batch=1
        )

    first_batch, second_batch, third_batch = split_into_three_batches(table)
    for rows, failing_commit in (
        (first_batch, crash_after_commit),
        (second_batch, crash_before_commit),
    ):
        write_feed_file(base_dir / "feed", table, rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(Snapshot, "commit", failing_commit)
            make_job().catch_up()
    write_feed_file(base_dir / "feed", table, third_batch)
    return make_job().finish()


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (HighBids, "bids", "STREAM_HIGH_BIDS"),
        (CityMargin, "order_detail", "STREAM_CITY_MARGIN"),
        (BidTraffic, "commands", "STREAM_BID_TRAFFIC"),
        (BidBursts, "commands", "STREAM_BID_BURSTS"),
        (BidderSessions, "commands", "STREAM_BIDDER_SESSIONS"),
        (ListingResponse, "commands", "STREAM_LISTING_RESPONSE"),
    ],
)
def test_crashes_and_batch_boundaries_do_not_change_result(
    spark, messy, tmp_path, monkeypatch, job_type, table, statement
):
    result = run_with_crashes(
        job_type, Tables(spark, messy), table, tmp_path, monkeypatch
    )
    assert_matches_sql(result, messy, getattr(streams_sql, statement))


def test_live_auction_applies_changes_exactly_once_despite_crashes(
    spark, messy, tmp_path, monkeypatch
):
    tables = Tables(spark, messy)
    init_state_from_tables(tables, str(tmp_path / "out"))
    outcomes = run_with_crashes(LiveAuction, tables, "commands", tmp_path, monkeypatch)

    on_time_commands = [
        row
        for row in TABLE_ROWS["commands"]
        if row["received_at"] <= row["ts"] + TEN_MINUTES
    ]
    expected = SequentialAuctionSimulator(
        {**TABLE_ROWS, "commands": on_time_commands}, Settings()
    )
    store = read_state(spark, str(tmp_path / "out"))
    assert_same_rows(
        collect_sorted_rows(outcomes, "seq", "outcome", "auction_id", "final_amount"),
        expected.outcome_rows(),
    )
    assert_same_rows(collect_sorted_rows(store.auctions), expected.auction_rows())
    assert_same_rows(collect_sorted_rows(store.bids), expected.bid_rows())

    already_ended_ids = {
        row["auction_id"] for row in TABLE_ROWS["auctions"] if row["status"] != "Active"
    }
    ended_auctions = [
        (row["auction_id"], row["status"])
        for row in expected.auctions
        if row["status"] != "Active"
    ]
    active_changes = [
        (auction_id, "Active")
        for _, auction_id, _ in expected.outcomes.values()
        if auction_id
    ]
    changes = collect_sorted_rows(store.read("auction_changes"), "auction_id", "status")
    assert_same_rows(
        changes,
        active_changes
        + [row for row in ended_auctions if row[0] not in already_ended_ids],
    )


def test_live_auction_picks_up_customers_registered_between_batches(
    spark, tables_of, tmp_path
):
    sources = Tables(spark, str(tmp_path / "sources"))
    for table in ("product", "inventory", "customer_account"):
        write_feed_file(Path(sources.path(table)), table, [])
    store = init_state_from_tables(
        tables_of(auctions=[auction(1, 1)]), str(tmp_path / "out")
    )
    job = LiveAuction(sources, str(tmp_path / "feed"), store.root)
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [
            call(10, november_datetime(14), "bid", 1),
            call(11, november_datetime(15), "bid", 1),
        ],
    )
    job.catch_up()

    write_feed_file(
        Path(sources.path("customer_account")), "customer_account", [{"customer_id": 1}]
    )
    assert collect_sorted_rows(job.finish(), "seq", "outcome") == [
        (10, "UNKNOWN_CUSTOMER"),
        (11, "ACCEPTED"),
    ]


def test_high_bids_reflect_auctions_closed_or_added_between_batches(
    tables_of, tmp_path
):
    tables = tables_of(auctions=[auction(1, 1), auction(3, 3)])
    job = HighBids(
        tables, str(tmp_path / "feed"), str(tmp_path / "out"), max_files_per_batch=1
    )
    write_feed_file(tmp_path / "feed", "bids", [bid(1, 1, 60), bid(2, 2, 70)])
    job.catch_up()
    assert collect_sorted_rows(job.result(), "auction_id") == [(1,)]

    updated_auctions = [auction(1, 1, status="Closed"), auction(2, 2), auction(3, 3)]
    write_rows(Path(tables.path("auctions")), "auctions", updated_auctions)
    for i in range(10):
        write_feed_file(tmp_path / "feed", "bids", [bid(10 + i, 3, 80 - i)])
    assert collect_sorted_rows(job.finish(), "auction_id", "bid_count", "high_bid") == [
        (2, 1, 70),
        (3, 10, 80),
    ]
    snapshot = Snapshot.latest(tables.spark, job.output)
    assert (
        snapshot.read_newest("bid_totals").count() == 1
        and len(snapshot.folders["bid_totals"]) == 4
    )


def test_manual_command_is_queued_behind_live_feed(spark, tables_of, tmp_path):
    tables = tables_of(auctions=[auction(1, 1)], customer_account=[{"customer_id": 1}])
    job = LiveAuction(
        tables,
        str(tmp_path / "feed"),
        init_state_from_tables(tables, str(tmp_path / "out")).root,
    )
    write_feed_file(
        tmp_path / "feed", "commands", [call(10, november_datetime(14, 9), "bid", 1)]
    )
    job.catch_up()

    manual_commands = tables_of(
        commands=[call(11, november_datetime(14, 9, 1), "cancel", 1)]
    ).commands
    with pytest.raises(ValueError, match="ahead of the live feed"):
        jobs.apply_batch(job.output, manual_commands, tables, "by hand")
    path_args = ["--store", job.output, "--sources", tables.folder]
    for time in ("09:01", "09:02"):
        main(
            [
                "call",
                "cancel",
                *path_args,
                "--seq",
                "11",
                "--product",
                "1",
                "--as-of",
                f"2023-11-14T{time}",
            ]
        )
    assert collect_sorted_rows(job.finish(), "seq", "outcome") == [
        (10, "ACCEPTED"),
        (11, "ACCEPTED"),
    ]
    assert collect_sorted_rows(
        read_state(spark, job.output).auctions, "status", "end_date"
    ) == [("Cancelled", november_datetime(14, 9, 1))]


def test_auction_stays_active_until_buffered_bid_is_processed(
    spark, tables_of, tmp_path
):
    tables = tables_of(auctions=[auction(1, 1)], customer_account=[{"customer_id": 1}])
    job = LiveAuction(
        tables,
        str(tmp_path / "feed"),
        init_state_from_tables(tables, str(tmp_path / "out")).root,
    )
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [call(10, november_datetime(19, 23, 58), "bid", 1)],
    )
    job.catch_up()
    assert collect_sorted_rows(
        jobs.close_expired(spark, job.output, november_datetime(20, 0, 1)).auctions,
        "status",
    ) == [("Active",)]

    write_feed_file(
        tmp_path / "feed", "commands", [call(11, november_datetime(20, 0, 20), "ping")]
    )
    job.catch_up()
    closed_auctions = jobs.close_expired(
        spark, job.output, november_datetime(20, 0, 21)
    ).auctions
    assert collect_sorted_rows(closed_auctions, "status", "winner_bid") == [
        ("Closed", 10)
    ]


def test_hourly_window_is_emitted_when_complete_and_includes_command_at_lateness_limit(
    tables_of, tmp_path
):
    job = BidTraffic(tables_of(), str(tmp_path / "feed"), str(tmp_path / "out"))
    last_ts_in_window = november_datetime(14, 10) - timedelta(microseconds=1)
    first_batch = [
        call(1, november_datetime(14, 9), "bid", 1),
        call(2, last_ts_in_window + TEN_MINUTES, "bid", 1),
    ]
    write_feed_file(tmp_path / "feed", "commands", first_batch)
    job.catch_up()
    assert job.result().isEmpty()

    on_time_command = call(
        3, last_ts_in_window, "bid", 1, received_at=last_ts_in_window + TEN_MINUTES
    )
    late_command = call(
        4, last_ts_in_window, "bid", 1, received_at=november_datetime(14, 10, 10)
    )
    invalid_command = {**on_time_command, "seq": 6, "kind": "end of feed"}
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [
            on_time_command,
            invalid_command,
            late_command,
            call(5, november_datetime(14, 10, 30), "bid", 1),
        ],
    )
    job.catch_up()
    assert collect_sorted_rows(job.result(), "hour_start", "requests") == [
        (november_datetime(14, 9), 2)
    ]


def test_out_of_order_command_merges_two_sessions(tables_of, tmp_path):
    job = BidderSessions(tables_of(), str(tmp_path / "feed"), str(tmp_path / "out"))
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [
            call(1, november_datetime(14, 9), "bid", 1),
            call(2, november_datetime(14, 9, 40), "bid", 2),
        ],
    )
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
    finally:
        query.stop()

    out_of_order_command = call(
        3,
        november_datetime(14, 9, 30),
        "bid",
        1,
        received_at=november_datetime(14, 9, 40),
    )
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [out_of_order_command, call(4, november_datetime(14, 12), "close")],
    )
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [
        (1, november_datetime(14, 9), november_datetime(14, 9, 40), 3, 0, 2)
    ]


def test_long_session_spans_multiple_tasks_and_batches(
    tables_of, tmp_path, as_if_large
):
    start = november_datetime(14)
    commands = [
        call(seq, start + timedelta(seconds=10 * seq), "bid", seq % 70)
        for seq in range(600)
    ]
    job = BidderSessions(tables_of(), str(tmp_path / "feed"), str(tmp_path / "out"))
    write_feed_file(tmp_path / "feed", "commands", commands[:300])
    job.catch_up()
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [*commands[299:], call(600, november_datetime(15), "history", customer_id=1)],
    )
    assert collect_sorted_rows(job.finish()) == [
        (1, start, commands[-1]["ts"], 600, 0, 70),
        (1, november_datetime(15), november_datetime(15), 0, 1, 0),
    ]


def test_late_commands_are_counted_as_dropped(spark, tables_of, tmp_path):
    late_command = call(
        2, november_datetime(14, 8), "bid", 1, received_at=november_datetime(14, 9)
    )
    write_feed_file(
        tmp_path / "feed",
        "commands",
        [call(1, november_datetime(14, 7), "add", 1), late_command],
    )
    job = ListingResponse(tables_of(), str(tmp_path / "feed"), str(tmp_path / "out"))
    assert collect_sorted_rows(job.finish(), "seq", "bid_requests") == [(1, 0)]
    assert Snapshot.latest(spark, job.output).notes["dropped_calls"] == 1


@pytest.mark.parametrize("job_type", [HighBids, BidBursts, BidderSessions])
def test_missing_feed_raises_without_finalizing_stream(tables_of, tmp_path, job_type):
    with pytest.raises(SourceError, match="no feed"):
        job_type(
            tables_of(), str(tmp_path / "mistyped"), str(tmp_path / "out")
        ).finish()
    assert not (tmp_path / "out").exists()
