"""Tests for the auction store and the jobs that write to it: retries, failure recovery and batch processing."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotwise.functions.timestamps import at
from lotwise.jobs import auction as jobs
from lotwise.jobs import ingest, reports
from lotwise.operators.calls import summarize_calls
from lotwise.operators.campaign import filter_affected_auctions
from lotwise.plans.ordered import TASK_ROWS_SETTING
from lotwise.settings import Settings
from lotwise.sources.snapshots import Snapshot, publish_table, read_published_table
from lotwise.sources.store import (
    AuctionStore,
    init_state_from_tables,
    init_state,
    read_state,
    write_state,
)
from lotwise.sources.tables import Tables
from tests.building import auction, bid, call, november_datetime, product, stock
from tests.comparing import assert_same_rows, with_read_counter, collect_sorted_rows
from tests.messy import generate_messy_tables
from tests.one_at_a_time import SequentialAuctionSimulator


@pytest.fixture
def shop(tables_of) -> Tables:
    """Product 1 has an active auction with no bids, product 2 has no active auction, and product 3 has two."""
    day = november_datetime(14)
    return tables_of(
        product=[product(1), product(2), product(3)],
        inventory=[stock(1), stock(2), stock(3)],
        customer_account=[{"customer_id": 1}],
        auctions=[
            auction(1, 1),
            auction(2, 2, status="Closed"),
            auction(3, 3),
            auction(4, 3, expire_date=november_datetime(25)),
        ],
        bids=[bid(8, 3, 60), bid(7, 3, 60), bid(9, 3, 55)],
        commands=[
            call(100, day, "add", 1),
            call(101, day, "add", 2),
            call(102, day, "bid", 1, 70),
            call(103, day, "bid", 1),
            call(104, day, "cancel", 3),
        ],
    )


@pytest.fixture
def path(shop, tmp_path) -> str:
    return init_state_from_tables(shop, str(tmp_path / "store")).root


def fail(*args, **kwargs):
    raise OSError("the machine went away")


def test_init_state_completes_partial_store_and_is_idempotent(spark, shop, tmp_path):
    init_state_from_tables(shop, str(tmp_path), ["auctions"])
    store = init_state(spark, str(tmp_path))
    assert (store.auctions.count(), store.bids.count(), store.settings()) == (
        4,
        0,
        Settings(),
    )
    assert init_state(spark, str(tmp_path)).version == store.version


def test_read_state_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(LookupError, match="no auction store"):
        read_state(spark, str(tmp_path))


def test_add_listings_stores_only_accepted_listings_and_is_idempotent(
    spark, shop, path
):
    for _ in range(2):
        outcomes = jobs.add_listings(path, shop.commands, shop, "monday")
        assert collect_sorted_rows(outcomes, "seq", "outcome") == [
            (100, "ALREADY_LISTED"),
            (101, "ACCEPTED"),
        ]
    listing = (
        101,
        2,
        november_datetime(14),
        november_datetime(21),
        None,
        Decimal("50.62"),
        "Active",
        None,
    )
    assert collect_sorted_rows(read_state(spark, path).auctions) == [
        *collect_sorted_rows(shop.auctions),
        listing,
    ]


def test_ignored_first_bid_stays_ignored_on_retry(spark, shop, path):
    for _ in range(2):
        outcomes = jobs.place_bids(path, shop.commands, shop, "monday")
        assert collect_sorted_rows(outcomes, "seq", "outcome") == [
            (102, "FIRST_BID_IGNORED"),
            (103, "ACCEPTED"),
        ]
    assert collect_sorted_rows(read_state(spark, path).bids) == [
        *collect_sorted_rows(shop.bids),
        (103, 1, 1, Decimal("50.62"), november_datetime(14)),
    ]


def test_redelivered_commands_are_deduplicated_across_batches(
    spark, shop, path, tables_of
):
    jobs.place_bids(path, shop.commands, shop, "monday")
    overlapping_commands = shop.commands.unionByName(
        tables_of(commands=[call(200, november_datetime(15), "bid", 1)]).commands
    )
    assert collect_sorted_rows(
        jobs.place_bids(path, overlapping_commands, shop, "tuesday"),
        "seq",
        "bid_amount",
    ) == [(200, Decimal("50.67"))]
    assert collect_sorted_rows(
        jobs.apply_batch(path, overlapping_commands, shop, "whole week"), "seq"
    ) == [(100,), (101,), (104,)]
    assert collect_sorted_rows(read_state(spark, path).bids, "bid_id") == [
        (7,),
        (8,),
        (9,),
        (103,),
        (200,),
    ]


def test_subsequent_job_scans_commands_once(shop, path):
    jobs.add_listings(path, shop.commands, shop, "monday")
    tracked_commands, rows_read = with_read_counter(shop.commands)
    assert collect_sorted_rows(
        jobs.cancel_auctions(path, tracked_commands, "monday"), "auction_id"
    ) == [(3,), (4,)]
    assert rows_read.value == shop.commands.count()


def test_subsequent_job_handles_duplicates_nulls_redeliveries_and_empty_input(
    shop, path, tables_of
):
    def run_cancel_batch(batch_id: str, *commands: dict) -> list[tuple]:
        return collect_sorted_rows(
            jobs.cancel_auctions(path, tables_of(commands=commands).commands, batch_id),
            "seq",
            "outcome",
        )

    jobs.cancel_auctions(path, shop.commands, "monday")
    assert run_cancel_batch("empty") == []
    assert run_cancel_batch("undated", call(200, None, "cancel", 2)) == [
        (200, "NOT_IN_AUCTION")
    ]
    redelivered_command = call(104, november_datetime(14), "cancel", 3)
    null_key_command = call(201, november_datetime(15), "cancel")
    edge_case_commands = [
        redelivered_command,
        null_key_command,
        call(202, november_datetime(15), "cancel", 1),
    ] * 2
    assert run_cancel_batch("odd", *edge_case_commands) == [
        (201, "NOT_IN_AUCTION"),
        (202, "ACCEPTED"),
    ]


def test_mixed_batch_outcomes_are_scanned_only_for_overlapping_commands(
    spark, path, tables_of, monkeypatch
):
    def get_unprocessed_seqs(*commands: dict) -> list[tuple]:
        return collect_sorted_rows(
            jobs._filter_unprocessed_commands(
                store, tables_of(commands=commands).commands
            ),
            "seq",
        )

    last_applied_command = call(104, november_datetime(14), "cancel", 3)
    new_command = call(200, november_datetime(15), "cancel")
    null_ts_command = call(201, None, "cancel", 1)
    outcomes = tables_of(commands=[last_applied_command]).commands
    store = read_state(spark, path).record_batch(jobs.OUTCOMES, "monday", outcomes)
    store = store.note(applied_through={"ts": str(november_datetime(14)), "seq": 104})
    tracked_outcomes, rows_read = with_read_counter(outcomes)
    monkeypatch.setattr(AuctionStore, "read", lambda *_: tracked_outcomes)
    assert get_unprocessed_seqs(new_command, new_command, null_ts_command) == [
        (200,),
        (200,),
        (201,),
    ]
    assert rows_read.value == 0
    assert get_unprocessed_seqs(last_applied_command, new_command) == [(200,)]
    assert get_unprocessed_seqs(null_ts_command) == [(201,)]
    assert get_unprocessed_seqs() == []


def test_answer_history_scans_commands_and_bids_once_for_rejections_and_responses(
    spark, shop, path, tables_of, monkeypatch
):
    def make_history_command(
        seq: int, customer_id: int | None, product_id: int | None = None
    ) -> dict:
        time_range = {
            "start_time": november_datetime(29),
            "end_time": november_datetime(30),
        }
        return (
            call(
                seq,
                november_datetime(30),
                "history",
                product_id,
                customer_id=customer_id,
            )
            | time_range
        )

    commands = [
        make_history_command(200, 1),
        make_history_command(200, 1, product_id=2),
        make_history_command(201, 99),
        make_history_command(202, None),
    ] * 2
    tracked_commands, commands_read = with_read_counter(
        tables_of(commands=commands).commands
    )
    tracked_bids, bids_read = with_read_counter(shop.bids)
    monkeypatch.setattr(AuctionStore, "bids", tracked_bids)
    responses = jobs.answer_history(path, tracked_commands, "monday")
    assert bids_read.value == 3
    assert collect_sorted_rows(responses, "seq", "outcome") == [
        (200, "EMPTY"),
        (201, "NEVER_BID"),
        (202, "NEVER_BID"),
    ]
    assert commands_read.value == len(commands)
    assert (
        collect_sorted_rows(
            jobs.answer_history(path, shop.commands, "no history calls")
        )
        == []
    )
    assert collect_sorted_rows(
        read_state(spark, path).read(jobs.HISTORY_REJECTIONS), "seq"
    ) == [(201,), (202,)]


def test_redelivered_add_does_not_relist_cancelled_product(
    spark, shop, path, tables_of
):
    jobs.add_listings(path, shop.commands, shop, "monday")
    jobs.cancel_auctions(
        path,
        tables_of(commands=[call(200, november_datetime(15), "cancel", 2)]).commands,
        "tuesday",
    )
    assert jobs.add_listings(path, shop.commands, shop, "monday again").isEmpty()
    assert collect_sorted_rows(
        read_state(spark, path).auctions.where("auction_id = 101"), "status"
    ) == [("Cancelled",)]


def test_cancel_ends_all_auctions_for_product_and_preserves_bids(spark, shop, path):
    for batch_id in ("monday", "monday", "monday again"):
        jobs.cancel_auctions(path, shop.commands, batch_id)
    store = read_state(spark, path)
    assert collect_sorted_rows(
        store.auctions, "auction_id", "status", "end_date", "winner_bid"
    ) == [
        (1, "Active", None, None),
        (2, "Closed", None, None),
        (3, "Cancelled", november_datetime(14), None),
        (4, "Cancelled", november_datetime(14), None),
    ]
    assert collect_sorted_rows(store.bids) == collect_sorted_rows(shop.bids)


def test_close_expired_is_atomic_and_idempotent(spark, shop, path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AuctionStore, "commit", fail)
        jobs.close_expired(spark, path, november_datetime(21))
    assert collect_sorted_rows(read_state(spark, path).auctions) == collect_sorted_rows(
        shop.auctions
    )
    assert len(read_state(spark, path).unused_folders()) == 1

    for _ in range(2):
        auctions = jobs.close_expired(spark, path, november_datetime(21)).auctions
        assert collect_sorted_rows(auctions, "auction_id", "status", "winner_bid") == [
            (1, "Closed", None),
            (2, "Closed", None),
            (3, "Closed", 7),
            (4, "Active", None),
        ]


def test_bid_placed_after_mixed_batch_can_win(spark, shop, path, tables_of):
    jobs.apply_batch(path, shop.commands, shop, "monday")
    jobs.place_bids(
        path,
        tables_of(commands=[call(200, november_datetime(15), "bid", 1, 90)]).commands,
        shop,
        "tuesday",
    )
    auctions = jobs.close_expired(spark, path, november_datetime(21)).auctions
    assert collect_sorted_rows(auctions.where("auction_id = 1"), "winner_bid") == [
        (200,)
    ]


def test_incremental_batches_match_full_replay_after_crash_retry_and_overlap(
    spark, messy, tmp_path, monkeypatch
):
    tables = Tables(spark, messy)
    path = init_state_from_tables(tables, str(tmp_path)).root
    first_batch = tables.commands.where(F.col("ts") < at(november_datetime(18, 6, 1)))
    jobs.apply_batch(path, first_batch, tables, "first")
    state_before_crash = read_state(spark, path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AuctionStore, "upsert_auctions", fail)
        jobs.apply_batch(path, tables.commands, tables, "all")
    jobs.apply_batch(path, first_batch, tables, "first")
    assert read_state(spark, path) == state_before_crash

    jobs.apply_batch(path, tables.commands, tables, "all")
    store = read_state(spark, path)
    expected = SequentialAuctionSimulator(generate_messy_tables(1), Settings())
    assert_same_rows(collect_sorted_rows(store.auctions), expected.auction_rows())
    assert_same_rows(collect_sorted_rows(store.bids), expected.bid_rows())
    outcomes = collect_sorted_rows(
        store.read(jobs.OUTCOMES), "seq", "outcome", "auction_id", "final_amount"
    )
    assert_same_rows(outcomes, expected.outcome_rows())


def test_apply_batch_raises_for_command_older_than_applied_batches(
    shop, path, tables_of
):
    jobs.apply_batch(path, shop.commands, shop, "monday")
    late_commands = tables_of(
        commands=[call(300, november_datetime(13), "bid", 1)]
    ).commands
    with pytest.raises(ValueError, match="call 300"):
        jobs.apply_batch(path, late_commands, shop, "sunday")


def test_apply_batch_scans_commands_twice(shop, path, tables_of):
    later_tables = tables_of(
        commands=[
            call(200, november_datetime(15), "bid", 1),
            call(201, november_datetime(22), "close"),
        ]
    )
    for batch_id, commands in {
        "monday": shop.commands,
        "tuesday": later_tables.commands,
    }.items():
        tracked_commands, rows_read = with_read_counter(commands)
        jobs.apply_batch(path, tracked_commands, shop, batch_id)
        assert rows_read.value == 2 * commands.count()


def test_subsequent_batches_handle_duplicates_null_keys_and_empty_input_but_reject_null_timestamps(
    spark, shop, path, tables_of
):
    def run_batch(batch_id: str, *commands: dict) -> list[tuple]:
        return collect_sorted_rows(
            jobs.apply_batch(
                path, tables_of(commands=commands).commands, shop, batch_id
            ),
            "seq",
            "outcome",
        )

    jobs.apply_batch(path, shop.commands, shop, "monday")
    assert run_batch("empty") == []
    day = november_datetime(15)
    null_key_commands = [
        call(200, day, "add"),
        call(201, day, "bid"),
        call(202, day, "cancel"),
    ]
    other_commands = [
        call(203, day, "bid", 1, customer_id=None),
        call(204, day, "bid", 2),
        call(205, november_datetime(21), "close"),
    ]
    ignored_commands = [
        call(103, november_datetime(14), "bid", 1),
        call(1, november_datetime(13), "ping", 1),
        call(206, day, None, 1),
    ]
    assert run_batch(
        "odd", *(null_key_commands + other_commands + ignored_commands) * 2
    ) == [
        (200, "PRODUCT_UNAVAILABLE"),
        (201, "AUCTION_UNAVAILABLE"),
        (202, "NOT_IN_AUCTION"),
        (203, "UNKNOWN_CUSTOMER"),
        (204, "ACCEPTED"),
        (205, "ACCEPTED"),
    ]
    assert collect_sorted_rows(
        read_state(spark, path).read_newest("auctions"), "auction_id", "winner_bid"
    ) == [(1, 103)]
    with pytest.raises(ValueError, match="call 300"):
        run_batch(
            "undated",
            call(300, None, "bid", 2),
            call(301, november_datetime(22), "bid", 2),
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(1, "SortMergeJoin"), (2, "BroadcastHashJoin")]
)
def test_products_are_broadcast_only_for_small_batches(
    shop, tables_of, configure, capsys, limit, join
):
    configure({TASK_ROWS_SETTING: limit})
    commands = tables_of(
        commands=[
            call(200, november_datetime(15), "bid", 2),
            call(201, november_datetime(22), "close"),
        ]
    ).commands
    affected_auctions = filter_affected_auctions(
        shop.auctions, summarize_calls(commands)
    )
    affected_auctions.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(affected_auctions, "auction_id") == [(1,), (2,), (3,)]


def test_rebuild_is_idempotent_and_does_not_overwrite_other_stores(
    shop, path, tmp_path
):
    rebuilt_stores = [
        jobs.rebuild_store(str(tmp_path / "new"), shop.commands, shop, Settings())
        for _ in range(2)
    ]
    assert rebuilt_stores[0] == rebuilt_stores[1]
    assert collect_sorted_rows(rebuilt_stores[0].bids, "bid_id", "auction_id") == [
        (103, 100)
    ]
    with pytest.raises(FileExistsError):
        jobs.rebuild_store(path, shop.commands, shop, Settings())


def test_clearance_stock_is_listed_once(spark, shop, path):
    assert collect_sorted_rows(
        jobs.list_clearance_stock(path, shop), "product_id", "auction_id"
    ) == [(2, -1)]
    assert jobs.list_clearance_stock(path, shop).isEmpty()
    assert collect_sorted_rows(
        read_state(spark, path).active_auctions, "auction_id"
    ) == [(-1,), (1,), (3,), (4,)]


@pytest.mark.parametrize("ratio", [0.0, -0.5, 1.01, float("nan")])
def test_out_of_range_max_price_ratio_is_rejected(spark, path, ratio):
    with pytest.raises(ValueError, match="max_price_ratio"):
        jobs.change_settings(spark, path, max_price_ratio=ratio)


def test_changing_one_setting_keeps_the_others(spark, path):
    jobs.change_settings(spark, path, max_price_ratio=0.9)
    assert read_state(spark, path).settings() == Settings(max_price_ratio=0.9)


def test_updated_campaign_dates_apply_to_new_listings_and_persist_after_init(
    spark, shop, path, tables_of
):
    start = datetime(2030, 1, 1)
    end = datetime(2030, 1, 15)
    with pytest.raises(ValueError, match="before its start"):
        jobs.change_settings(spark, path, campaign_start=start)
    jobs.change_settings(spark, path, campaign_start=start, campaign_end=end)
    assert init_state(spark, path).settings() == Settings(
        campaign_start=start, campaign_end=end
    )
    pre_campaign_commands = tables_of(
        commands=[call(200, datetime(2029, 1, 1), "add", 2)]
    ).commands
    assert collect_sorted_rows(
        jobs.add_listings(path, pre_campaign_commands, shop, "ahead"),
        "outcome",
        "start_date",
    ) == [("ACCEPTED", start)]


def test_apply_batch_writes_only_changed_auctions(spark, shop, path, tables_of):
    written_rows = []
    for seq, kind in enumerate(["bid", "bid", "cancel"], 200):
        jobs.apply_batch(
            path,
            tables_of(commands=[call(seq, november_datetime(15), kind, 1)]).commands,
            shop,
            str(seq),
        )
        written_rows.append(
            collect_sorted_rows(
                read_state(spark, path).read_newest("auctions"), "auction_id", "status"
            )
        )
    assert written_rows == [[], [], [(1, "Cancelled")]]
    assert collect_sorted_rows(read_state(spark, path).contending_bids, "bid_id") == [
        (7,),
        (200,),
        (201,),
    ]


def test_compaction_bounds_folder_count_and_preserves_rows_across_many_batches(
    spark, shop, path, tables_of
):
    store = read_state(spark, path)
    ids = range(100, 150)
    for n in ids:
        closed_auctions = [auction(n - 20, n, status="Closed")] if n - 20 in ids else []
        updates = tables_of(
            auctions=[auction(n, n), *closed_auctions],
            bids=[bid(n, n, 60), bid(n + 100, n, 50)],
        )
        store = (
            store.tidied()
            .upsert_auctions(updates.auctions, bids=updates.bids)
            .record_batch("log", str(n), updates.bids)
        )
        store = store.commit()
        assert max(map(len, store.folders.values())) <= 20
    expected_new_rows = [(n, "Closed" if n < 130 else "Active") for n in ids]
    assert (
        collect_sorted_rows(store.auctions, "auction_id", "status")
        == collect_sorted_rows(shop.auctions, "auction_id", "status")
        + expected_new_rows
    )
    assert store.bids.count() == 103
    assert {(n,) for n in range(130, 150)} <= set(
        collect_sorted_rows(store.contending_bids, "bid_id")
    )
    assert collect_sorted_rows(store.batch_outcomes("log", "103"), "bid_id") == [
        (103,),
        (203,),
    ]


def test_migration_cascades_quarantine_keeps_circular_references_and_is_idempotent(
    spark, tables_of, path, tmp_path
):
    def make_closed_auction(auction_id: int, winner_bid: int) -> dict:
        return auction(auction_id, None, status="Closed", winner_bid=winner_bid)

    invalid_auctions = [
        auction(1, 1, status="ACTIVE"),
        auction(2, 9),
        auction(4, 1),
        make_closed_auction(5, 99),
    ]
    dependent_auctions = [
        make_closed_auction(11, 101),
        make_closed_auction(12, 111),
        make_closed_auction(13, 112),
    ]
    valid_auctions = [
        auction(3, 1),
        make_closed_auction(21, 122),
        make_closed_auction(22, 121),
    ]
    bids = [bid(100 + n, n, 60) for n in (1, 11, 12, 21, 22, 77)] + [
        bid(99, 5, 60, customer_id=2)
    ]
    reference_data = {"product": [product(1)], "customer_account": [{"customer_id": 1}]}
    tables = tables_of(
        auctions=invalid_auctions + dependent_auctions + valid_auctions,
        bids=bids,
        **reference_data,
    )

    store = jobs.migrate_store(tables, str(tmp_path / "new"))
    assert jobs.migrate_store(tables, store.root) == store
    assert collect_sorted_rows(store.auctions) == collect_sorted_rows(
        tables_of(auctions=valid_auctions).auctions
    )
    assert collect_sorted_rows(store.bids, "bid_id") == [(121,), (122,)]
    assert collect_sorted_rows(
        store.read("quarantined_auctions"), "auction_id", "verdict"
    ) == [
        (1, "UNKNOWN_STATUS"),
        (2, "UNKNOWN_PRODUCT"),
        (4, "ALREADY_LISTED"),
        *((n, "WINNER_NOT_LOADED") for n in (5, 11, 12, 13)),
    ]
    assert collect_sorted_rows(store.read("quarantined_bids"), "bid_id", "verdict") == [
        (99, "UNKNOWN_CUSTOMER"),
        *((n, "AUCTION_NOT_LOADED") for n in (101, 111, 112, 177)),
    ]
    with pytest.raises(FileExistsError):
        jobs.migrate_store(tables, path)


@pytest.mark.parametrize("rows", [0, 2])
def test_jobs_require_exactly_one_settings_row(tables_of, tmp_path, rows):
    tables = tables_of(threshold=[asdict(Settings())] * rows)
    path = init_state_from_tables(tables, str(tmp_path)).root
    for job in (jobs.add_listings, jobs.place_bids, jobs.apply_batch):
        with pytest.raises(ValueError, match="exactly one row"):
            job(path, tables.commands, tables, "monday")


def test_only_first_concurrent_commit_succeeds(spark, path):
    first_writer = read_state(spark, path)
    second_writer = read_state(spark, path)
    first_writer.note(writer="one").commit()
    with pytest.raises(FileExistsError):
        second_writer.note(writer="other").commit()
    assert read_state(spark, path).notes["writer"] == "one"


def test_snapshot_latest_returns_highest_version(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    for version in range(1, 20):
        snapshot = snapshot.commit()
        assert Snapshot.latest(spark, str(tmp_path)).version == version


def test_snapshot_matches_source_partitions_bids_by_day_and_accepts_new_batches(
    spark, shop, tmp_path
):
    store = write_state(shop, str(tmp_path))
    for table_name in ("auctions", "bids", "threshold"):
        assert collect_sorted_rows(getattr(store, table_name)) == collect_sorted_rows(
            getattr(shop, table_name)
        )
    assert [partition.name for partition in tmp_path.glob("bids/*/bid_day=*")] == [
        "bid_day=2023-11-13"
    ]
    jobs.place_bids(store.root, shop.commands, shop, "monday")
    assert collect_sorted_rows(read_state(spark, store.root).bids, "bid_id") == [
        (7,),
        (8,),
        (9,),
        (103,),
    ]


def test_compaction_preserves_rows_and_completed_batches(spark, shop, path):
    jobs.apply_batch(path, shop.commands, shop, "monday")
    before = read_state(spark, path)
    after = write_state(before, path)
    assert len(after.folders["auctions"]) == len(after.folders["bids"]) == 1
    assert (collect_sorted_rows(after.auctions), collect_sorted_rows(after.bids)) == (
        collect_sorted_rows(before.auctions),
        collect_sorted_rows(before.bids),
    )
    assert after.has_batch(jobs.OUTCOMES, "monday")


def test_republishing_overwrites_table_even_with_empty_input(spark, shop, tmp_path):
    for df in (shop.bids, shop.bids, shop.bids.limit(0)):
        publish_table(df, str(tmp_path), "copy", filed_by="auction_id")
        assert collect_sorted_rows(
            read_published_table(spark, str(tmp_path), "copy")
        ) == collect_sorted_rows(df)


def test_settle_stock_is_idempotent(tables_of, tmp_path):
    sold_auction = auction(1, 1, status="Closed", winner_bid=7)
    tables = tables_of(
        inventory=[stock(1)], auctions=[sold_auction], bids=[bid(7, 1, 60)]
    )
    for _ in range(2):
        settled_stock = reports.settle_stock(
            tables.inventory, tables.auctions, tables.bids, str(tmp_path)
        )
    assert collect_sorted_rows(settled_stock) == [(1, 10, 1, 9, 0, False)]


def test_ingest_preserves_valid_commands_and_appends_only_new_ones(
    spark, messy, tmp_path
):
    commands = Tables(spark, messy).commands
    ingest.ingest_commands(commands.where("seq < 40000"), str(tmp_path))
    ingested_commands = ingest.ingest_commands(commands, str(tmp_path))
    assert collect_sorted_rows(
        ingested_commands, *commands.columns
    ) == collect_sorted_rows(commands.distinct())
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean")).select("verdict").distinct()
    ) == [("VALID",)]
    assert Path(tmp_path, "clean", "call_day=2023-11-13").is_dir()
