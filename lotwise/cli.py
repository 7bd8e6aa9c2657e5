"""Run the auction jobs, streaming jobs and predefined queries from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.jobs import auction, ingest, reports
from lotwise.operators import audits, calls, sales, siting
from lotwise.operators.campaign import CAMPAIGN_TABLES
from lotwise.operators.history import get_customer_history
from lotwise.plans.joins import union_by_name
from lotwise.queries.index import all_queries
from lotwise.session import build_session
from lotwise.settings import Settings
from lotwise.sources import store
from lotwise.sources.schemas import STATE_SCHEMAS
from lotwise.sources.snapshots import publish_table
from lotwise.sources.tables import load_sources, read_validated_table
from lotwise.streaming.ordered import (
    BidderSessions,
    ListingResponse,
    LiveAuction,
    enqueue_calls,
)
from lotwise.streaming.totals import CityMargin, HighBids
from lotwise.streaming.windows import BidBursts, BidTraffic

MAX_DISPLAY_ROWS = 50
STREAM_JOBS = {
    "auction": LiveAuction,
    "high-bids": HighBids,
    "bid-traffic": BidTraffic,
    "bid-bursts": BidBursts,
    "sessions": BidderSessions,
    "listing-response": ListingResponse,
    "city-margin": CityMargin,
}
STORE_LOCATION_TABLES = ("order_detail", *sales.LINE_CONTEXT_TABLES)


def install(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing auction store tables. Campaign dates are ignored if the store already has settings."""
    settings = Settings().changed(
        campaign_start=args.campaign_start, campaign_end=args.campaign_end
    )
    if args.take_over:
        store.init_state_from_tables(
            load_sources(spark, args.take_over, STATE_SCHEMAS), args.store
        )
    return _summarize_state(store.init_state(spark, args.store, settings))


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate exported auctions and bids to a new store, quarantining rows that fail validation."""
    tables = load_sources(
        spark, args.sources, ("auctions", "bids", "product", "customer_account")
    )
    state = auction.migrate_store(tables, args.store)
    return (
        union_by_name(state.read(table) for table in auction.QUARANTINE_TABLES.values())
        .groupBy("verdict")
        .count()
    )


def list_stock(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a listing with default terms for every eligible product not already in auction."""
    tables = load_sources(spark, args.sources, ("product", "inventory"))
    return (
        auction.list_clearance_stock(args.store, tables)
        .groupBy("start_date", "expire_date")
        .count()
    )


def add_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the add calls in a log and store the accepted listings."""
    return _run_command_job(auction.add_listings, spark, args, ("product", "inventory"))


def place_bids(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the bid calls in a log and store the accepted bids."""
    return _run_command_job(
        auction.place_bids, spark, args, ("product", "customer_account")
    )


def cancel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the cancel calls in a log."""
    return _count_outcomes(
        auction.cancel_auctions(
            args.store, read_validated_table(spark, args.log, "commands"), args.batch
        )
    )


def close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close expired auctions and record their winners."""
    return (
        auction.close_expired(spark, args.store, args.as_of or _utc_now())
        .auctions.groupBy("status")
        .count()
    )


def apply(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the add, bid, cancel and close calls in a log in order, and record rejected history calls."""
    return _run_command_job(
        partial(auction.apply_batch, check_history=True), spark, args, CAMPAIGN_TABLES
    )


def call(spark: SparkSession, args: Namespace) -> DataFrame:
    """Submit a single add, bid, cancel or close call. Calls at or after a live feed's watermark are queued."""
    now = args.as_of or _utc_now()
    batch = f"call {args.seq}"
    command = calls.create_single_call_log(
        spark,
        args.kind,
        args.seq,
        now,
        product_id=args.product,
        customer_id=args.bidder,
        amount=args.amount,
        expire_date=args.expires,
    )
    if now >= (
        auction.get_feed_watermark(store.read_state(spark, args.store)) or datetime.max
    ):
        enqueue_calls(args.store, command, batch)
        return command.select("seq", F.lit("QUEUED").alias("outcome"))
    tables = load_sources(spark, args.sources, CAMPAIGN_TABLES)
    outcome = auction.apply_batch(
        args.store, command, tables, batch, _resolve_settings(spark, args.store, args)
    )
    return outcome.select("seq", "outcome", "auction_id", "final_amount")


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a new auction store by replaying a call log."""
    tables = load_sources(spark, args.sources, (*CAMPAIGN_TABLES, "threshold"))
    commands = read_validated_table(spark, args.log, "commands")
    return _summarize_state(
        auction.rebuild_store(args.output, commands, tables, tables.settings())
    )


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a customer's bids in a time range."""
    state = store.read_state(spark, args.store)
    bids = get_customer_history(
        state.bids,
        state.auctions,
        args.customer,
        args.start,
        args.end,
        not args.any_status,
    )
    return bids.orderBy("bid_date", "bid_id")


def answer_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the results of the history calls in a log, and record the rejected calls."""
    results = auction.answer_history(
        args.store, read_validated_table(spark, args.log, "commands"), args.batch
    )
    return _count_outcomes(publish_table(results, args.output, "bid_history"))


def change_settings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the minimum bid increment, the price cap or the campaign dates."""
    changes = (
        args.min_increase,
        args.max_price_ratio,
        args.campaign_start,
        args.campaign_end,
    )
    return auction.change_settings(spark, args.store, *changes).threshold


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every audit on the auction store and publish the findings."""
    tables = load_sources(spark, args.sources, ("product", "customer_account"))
    return reports.audit_store(store.read_state(spark, args.store), tables, args.output)


def rejections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the calls rejected by any of the store's jobs, with their rejection reasons."""
    return _count_outcomes(
        reports.report_store_rejections(
            store.read_state(spark, args.store), args.output
        )
    )


def settle_stock(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the clearance stock remaining after auction sales."""
    state = store.read_state(spark, args.store)
    tables = load_sources(spark, args.sources, ["inventory"])
    return (
        reports.settle_stock(tables.inventory, state.auctions, state.bids, args.output)
        .groupBy("is_short")
        .count()
    )


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the store's tables to a self-contained store, or compact in place if the output path is the same."""
    return _summarize_state(
        store.write_state(store.read_state(spark, args.store), args.output)
    )


def ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Ingest a raw log into daily partitions, quarantining invalid rows."""
    ingest.ingest_commands(
        read_validated_table(spark, args.log, "commands"), args.output
    )


def recommend_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend cities for new stores."""
    tables = load_sources(spark, args.sources, STORE_LOCATION_TABLES)
    return siting.recommend_cities(tables, args.cities, args.stores, args.country)


def sales_fact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish last year's sales to individual customers, partitioned by month."""
    published = reports.build_sales_fact(
        load_sources(spark, args.sources, STORE_LOCATION_TABLES),
        args.output,
        args.country,
    )
    return published.groupBy("order_month").count().orderBy("order_month")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. For the auction job, the output path is the auction store."""
    job_type = STREAM_JOBS[args.job]
    tables = load_sources(spark, args.sources, job_type.joined_tables)
    job = job_type(tables, args.feed, args.output, args.max_files_per_batch)
    if args.clamp_expiry or args.accept_explicit_first_bid:
        if not isinstance(job, LiveAuction):
            raise ValueError("the rule switches apply only to the auction job")
        job = replace(job, settings=_resolve_settings(spark, args.output, args))
    if args.until == "finished":
        job.finish()
    elif args.until == "caught-up":
        job.catch_up()
    else:
        job.start().awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    result = all_queries()[args.name](spark, args.sources)
    return (
        publish_table(result, args.publish_to, args.name) if args.publish_to else result
    )


def list_queries() -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _run_command_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    args: Namespace,
    table_names: Sequence[str],
) -> DataFrame:
    commands = read_validated_table(spark, args.log, "commands")
    tables = load_sources(spark, args.sources, table_names)
    return _count_outcomes(
        job(
            args.store,
            commands,
            tables,
            args.batch,
            _resolve_settings(spark, args.store, args),
        )
    )


def _resolve_settings(spark: SparkSession, path: str, args: Namespace) -> Settings:
    stored_settings = store.read_state(spark, path).settings()
    return replace(
        stored_settings,
        clamp_expiry=args.clamp_expiry,
        accept_explicit_first_bid=args.accept_explicit_first_bid,
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _summarize_state(state: store.AuctionStore) -> DataFrame:
    return audits.state_summary(state.auctions, state.bids, state.threshold)


def _count_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def utc_time(text: str) -> datetime:
    """Parse an ISO date or datetime into a naive UTC datetime. Values without an offset are assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "a name from list-queries",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "kind": {"choices": codes.MUTATING_KINDS},
    "--sources": {"required": True, "help": "folder of NAME.parquet tables"},
    "--store": {"required": True, "help": "folder of the auction store"},
    "--log": {"required": True, "help": "Parquet file or folder of calls"},
    "--feed": {"required": True, "help": "folder in which Parquet files land"},
    "--output": {"required": True, "help": "folder to write to"},
    "--publish-to": {"help": "folder to publish the whole result in"},
    "--take-over": {
        "help": "folder of exported auctions, bids and threshold to start from, without copying"
    },
    "--batch": {
        "required": True,
        "help": "name of this batch; a finished batch is not applied again",
    },
    "--as-of": {"type": utc_time, "help": "the time at which to act (default: now)"},
    "--seq": {
        "type": int,
        "required": True,
        "help": "an unused call number, which becomes the auction or bid id",
    },
    "--product": {"type": int, "help": "product id"},
    "--bidder": {"type": int, "help": "customer id"},
    "--amount": {
        "type": Decimal,
        "help": "opening price or offer (default: the lowest allowed)",
    },
    "--expires": {
        "type": utc_time,
        "help": "when bidding stops (default: a week after it starts)",
    },
    "--customer": {"type": int, "required": True, "help": "customer id"},
    "--start": {"type": utc_time, "required": True, "help": "earliest bid time"},
    "--end": {"type": utc_time, "required": True, "help": "latest bid time"},
    "--any-status": {
        "action": "store_true",
        "help": "include auctions that are no longer Active",
    },
    "--min-increase": {"type": Decimal, "help": "the least raise over the high bid"},
    "--max-price-ratio": {
        "type": float,
        "help": "the price cap as a share of list price, above 0 and at most 1",
    },
    "--campaign-start": {
        "type": utc_time,
        "help": "when bidding on new listings can start",
    },
    "--campaign-end": {
        "type": utc_time,
        "help": "the last moment for listings and bids",
    },
    "--clamp-expiry": {
        "action": "store_true",
        "help": "lower expiries to the campaign end",
    },
    "--accept-explicit-first-bid": {
        "action": "store_true",
        "help": "let a stated amount open an auction",
    },
    "--country": {
        "default": sales.HOME_COUNTRY,
        "help": "country code (default: %(default)s)",
    },
    "--cities": {
        "type": int,
        "default": siting.NUM_RECOMMENDED_CITIES,
        "help": "how many cities to name",
    },
    "--stores": {
        "type": int,
        "default": siting.NUM_PROTECTED_STORES,
        "help": "how many top stores protect their city",
    },
    "--until": {
        "choices": ["stopped", "caught-up", "finished"],
        "default": "stopped",
        "help": "keep running, stop after the files that have landed, or treat those as the end of the feed",
    },
    "--max-files-per-batch": {
        "type": int,
        "help": "limit on the size of a micro-batch",
    },
}
_BOOLEAN_FLAGS = ("--clamp-expiry", "--accept-explicit-first-bid")
_COMMAND_JOB_OPTIONS = ("--store", "--sources", "--log", "--batch", *_BOOLEAN_FLAGS)
_REQUEST_OPTIONS = ("--product", "--bidder", "--amount", "--expires")
_CAMPAIGN_DATE_OPTIONS = ("--campaign-start", "--campaign-end")
_COMMANDS = {
    install: ("--store", "--take-over", *_CAMPAIGN_DATE_OPTIONS),
    migrate: ("--sources", "--store"),
    list_stock: ("--store", "--sources"),
    add_listings: _COMMAND_JOB_OPTIONS,
    place_bids: _COMMAND_JOB_OPTIONS,
    cancel: ("--store", "--log", "--batch"),
    close: ("--store", "--as-of"),
    apply: _COMMAND_JOB_OPTIONS,
    call: (
        "kind",
        "--store",
        "--sources",
        "--seq",
        "--as-of",
        *_REQUEST_OPTIONS,
        *_BOOLEAN_FLAGS,
    ),
    rebuild: ("--sources", "--log", "--output"),
    history: ("--store", "--customer", "--start", "--end", "--any-status"),
    answer_history: ("--store", "--log", "--batch", "--output"),
    change_settings: (
        "--store",
        "--min-increase",
        "--max-price-ratio",
        *_CAMPAIGN_DATE_OPTIONS,
    ),
    audit: ("--store", "--sources", "--output"),
    rejections: ("--store", "--output"),
    settle_stock: ("--store", "--sources", "--output"),
    snapshot: ("--store", "--output"),
    ingest_log: ("--log", "--output"),
    recommend_cities: ("--sources", "--country", "--cities", "--stores"),
    sales_fact: ("--sources", "--country", "--output"),
    stream: (
        "job",
        "--sources",
        "--feed",
        "--output",
        "--until",
        "--max-files-per-batch",
        *_BOOLEAN_FLAGS,
    ),
    query: ("name", "--sources", "--publish-to"),
    list_queries: (),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotwise", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="how many rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its summary."""
    args = _build_parser().parse_args(argv)
    if args.command is list_queries:
        list_queries()
        return
    summary = args.command(
        SparkSession.getActiveSession() or build_session(settings=dict(args.set)), args
    )
    if summary is not None:
        summary.show(args.show, truncate=False)
