"""End-to-end tests for the CLI."""

from __future__ import annotations

import pytest

from lotwise.cli import main
from lotwise.operators import siting
from lotwise.queries import audits_sql
from lotwise.queries.index import all_queries
from lotwise.sources.snapshots import read_published_table
from lotwise.sources.store import read_state
from lotwise.sources.tables import Tables
from tests.building import amount, call, november_datetime, product, stock
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def shop(tables_of) -> Tables:
    commands = [
        call(10, november_datetime(13), "add", 1),
        call(11, november_datetime(14), "bid", 1, 60),
        call(12, november_datetime(15), "bid", 1),
    ]
    accounts = [{"customer_id": 1}]
    return tables_of(
        product=[product(1)],
        inventory=[stock(1)],
        customer_account=accounts,
        commands=commands,
    )


def test_auction_lifecycle_end_to_end(spark, shop, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    batch_args = [
        *store_args,
        "--sources",
        shop.folder,
        "--log",
        shop.path("commands"),
        "--batch",
        "week 46",
    ]
    main(["install", *store_args])
    main(["change-settings", *store_args, "--min-increase", "2"])
    main(["add-listings", *batch_args])
    main(["place-bids", *batch_args, "--accept-explicit-first-bid"])
    main(["close", *store_args, "--as-of", "2023-11-21T01:00+01:00"])
    main(["snapshot", *store_args, "--output", str(tmp_path / "copy")])

    snapshot = read_state(spark, str(tmp_path / "copy"))
    auction_rows = collect_sorted_rows(
        snapshot.auctions, "auction_id", "status", "end_date", "winner_bid"
    )
    assert auction_rows == [(10, "Closed", november_datetime(21), 12)]
    assert collect_sorted_rows(snapshot.bids, "bid_id", "bid_amount") == [
        (11, 60),
        (12, 62),
    ]

    def run_history(*options: str) -> str:
        capsys.readouterr()
        main(
            [
                "history",
                *store_args,
                "--start",
                "2023-11-14",
                "--end",
                "2023-11-15",
                *options,
            ]
        )
        return capsys.readouterr().out

    assert run_history("--customer", "1", "--any-status").count("LISTED") == 2
    assert "EMPTY" in run_history("--customer", "1")
    assert "NEVER_BID" in run_history("--customer", "2")


def test_call_subcommand_validates_and_applies_single_calls(spark, shop, tmp_path):
    def run_call(kind: str, seq: int, day: int, *options: str) -> None:
        path_args = ["--store", str(tmp_path), "--sources", shop.folder]
        main(
            [
                "call",
                kind,
                *path_args,
                "--seq",
                str(seq),
                "--as-of",
                november_datetime(day).isoformat(),
                *options,
            ]
        )

    main(["install", "--store", str(tmp_path)])
    run_call(
        "add", 1, 13, "--product", "1", "--amount", "70", "--expires", "2023-11-15"
    )
    run_call("bid", 2, 14, "--product", "1", "--bidder", "1")
    run_call("close", 3, 16)
    expected_auction = (
        1,
        1,
        november_datetime(13),
        november_datetime(15),
        november_datetime(16),
        70,
        "Closed",
        2,
    )
    assert collect_sorted_rows(read_state(spark, str(tmp_path)).auctions) == [
        expected_auction
    ]
    with pytest.raises(ValueError, match="takes no amount"):
        run_call("cancel", 4, 17, "--product", "1", "--amount", "5")


@pytest.mark.parametrize(
    ("switches", "accepted"),
    [([], {12: "50.62"}), (["--accept-explicit-first-bid"], {11: "60", 12: "60.05"})],
)
def test_stream_applies_bids_to_listed_stock(spark, shop, tmp_path, switches, accepted):
    store_dir = str(tmp_path)
    source_args = ["--sources", shop.folder]
    main(["install", "--store", store_dir])
    main(["list-stock", "--store", store_dir, *source_args])
    feed_args = ["--feed", shop.path("commands"), "--until", "finished"]
    main(
        [
            "stream",
            "auction",
            *source_args,
            *feed_args,
            "--output",
            store_dir,
            *switches,
        ]
    )
    bids = collect_sorted_rows(
        read_state(spark, store_dir).bids, "bid_id", "auction_id", "bid_amount"
    )
    assert bids == [(bid_id, -1, amount(value)) for bid_id, value in accepted.items()]


def test_reports_on_store_rebuilt_from_ingested_log(spark, shop, tmp_path):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "reports")
    source_args = ["--sources", shop.folder]
    main(
        [
            "ingest-log",
            "--log",
            shop.path("commands"),
            "--output",
            str(tmp_path / "calls"),
        ]
    )
    main(
        [
            "rebuild",
            *source_args,
            "--log",
            str(tmp_path / "calls" / "clean"),
            "--output",
            store_dir,
        ]
    )
    main(["close", "--store", store_dir])
    main(["rejections", "--store", store_dir, "--output", output_dir])
    main(["settle-stock", "--store", store_dir, *source_args, "--output", output_dir])
    assert collect_sorted_rows(
        read_published_table(spark, output_dir, "rejections"), "seq", "outcome"
    ) == [(11, "FIRST_BID_IGNORED")]
    assert collect_sorted_rows(
        read_published_table(spark, output_dir, "stock"), "product_id", "stock_after"
    ) == [(1, 9)]


def test_publishes_rejections_from_all_jobs_after_migration_and_reschedule(
    spark, tables_of, tmp_path
):
    ts = november_datetime(29)
    commands = [
        call(10, ts, "add", 1),
        call(11, ts, "bid", 1),
        call(12, ts, "history", customer_id=1),
    ]
    tables = tables_of(product=[product(1)], inventory=[stock(1)], commands=commands)
    store_args = ["--store", str(tmp_path / "store")]
    source_args = ["--sources", tables.folder]
    output_dir = str(tmp_path / "out")
    batch_args = [*store_args, "--log", tables.path("commands"), "--batch", "week 48"]
    main(["migrate", *store_args, *source_args])
    main(["change-settings", *store_args, "--campaign-end", "2023-12-31"])
    main(["add-listings", *batch_args, *source_args])
    main(["place-bids", *batch_args, *source_args])
    main(["answer-history", *batch_args, "--output", output_dir])
    main(["rejections", *store_args, "--output", output_dir])
    rejections = collect_sorted_rows(
        read_published_table(spark, output_dir, "rejections"), "seq", "job", "outcome"
    )
    assert rejections == [
        (11, "place_bids", "UNKNOWN_CUSTOMER"),
        (12, "bid_history", "NEVER_BID"),
    ]


def test_reinstall_does_not_overwrite_campaign_dates(spark, tmp_path):
    for day in (28, 29):
        main(
            [
                "install",
                "--store",
                str(tmp_path),
                "--campaign-end",
                november_datetime(day).isoformat(),
            ]
        )
    assert read_state(
        spark, str(tmp_path)
    ).settings().campaign_end == november_datetime(28)


def test_audit_of_imported_store_matches_reference_sql(spark, messy, tmp_path):
    store_dir = str(tmp_path / "store")
    findings_dir = str(tmp_path / "findings")
    main(["install", "--store", store_dir, "--take-over", messy])
    main(["audit", "--store", store_dir, "--sources", messy, "--output", findings_dir])
    for name in (
        "row_violations",
        "orphan_rows",
        "bid_rule_audit",
        "winner_audit",
        "overlapping_auctions",
    ):
        assert_matches_sql(
            read_published_table(spark, findings_dir, name),
            messy,
            getattr(audits_sql, name.upper()),
        )


def test_site_selection_respects_country_option(spark, messy, tmp_path, capsys):
    options = ["--sources", messy, "--country", "CA"]
    [top_city] = siting.recommend_cities(
        Tables(spark, messy), k=1, n_stores=0, country="CA"
    ).collect()
    main(["recommend-cities", *options, "--cities", "1", "--stores", "0"])
    assert str(top_city.total_gross_margin) in capsys.readouterr().out

    main(["sales-fact", *options, "--output", str(tmp_path)])
    sales = read_published_table(spark, str(tmp_path), "individual_sales").collect()
    assert (
        sum(row.margin for row in sales if row.city == top_city.city)
        == top_city.total_gross_margin
    )


def test_queries_can_be_listed_and_published(spark, messy, tmp_path, capsys):
    main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "top_stores", "--sources", messy, "--publish-to", str(tmp_path)])
    assert read_published_table(spark, str(tmp_path), "top_stores").count() == 30
