"""Extract requests from the raw call log and validate its rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.functions import rules
from lotwise.functions.timestamps import truncate_to_day
from lotwise.sources.schemas import COMMANDS
from lotwise.sources.tables import create_literal_df

# The arguments that each kind of call takes.
ARGUMENTS_BY_KIND = {
    codes.ADD: ("product_id", "amount", "expire_date"),
    codes.BID: ("product_id", "customer_id", "amount"),
    codes.CANCEL: ("product_id",),
    codes.CLOSE: (),
    codes.HISTORY: ("customer_id", "start_time", "end_time", "active"),
}
# Columns copied from a call to its outcome, so that a rejection can be traced without the log.
IDENTITY_COLUMNS = ("seq", "ts", "product_id", "customer_id")


def create_single_call_log(
    spark: SparkSession, kind: str, seq: int, ts: datetime, **arguments: object
) -> DataFrame:
    """Create a call log with a single call, for manual operations. Omitted arguments are null."""
    unexpected = [
        name
        for name, value in arguments.items()
        if value is not None and name not in ARGUMENTS_BY_KIND[kind]
    ]
    if unexpected:
        raise ValueError(f"a call of kind {kind} takes no {', '.join(unexpected)}")
    values = {"seq": seq, "ts": ts, "received_at": ts, "kind": kind, **arguments}
    return create_literal_df(
        spark, [tuple(values.get(name) for name in COMMANDS.names)], COMMANDS
    )


def filter_by_kind(commands: DataFrame, *kinds: str) -> DataFrame:
    """Return the rows of the given kinds, including redelivered duplicates."""
    return commands.where(F.col("kind").isin(*kinds))


def requests(
    commands: DataFrame, kind: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated calls of one kind, with ``seq``, ``ts``, that kind's arguments and ``extra_columns``."""
    return (
        filter_by_kind(commands, kind)
        .select(*dict.fromkeys(["seq", "ts", *ARGUMENTS_BY_KIND[kind], *extra_columns]))
        .distinct()
    )


def summarize_calls(
    commands: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Summarize the mutating calls: one row per distinct add, cancel and close, and one row per product for bids.

    ``rows`` is the number of log rows aggregated into each row. ``extra_columns`` are additional grouping keys.
    """
    detail_columns = ("seq", "ts", "customer_id", "amount", "expire_date")
    non_bid_details = (
        F.when(F.col("kind") != codes.BID, F.col(name)).alias(name)
        for name in detail_columns
    )
    projected = filter_by_kind(commands, *codes.MUTATING_KINDS).select(
        "kind", "product_id", *non_bid_details, *extra_columns
    )
    return projected.groupBy(*projected.columns).agg(F.count("*").alias("rows"))


def get_identity_columns(calls: DataFrame) -> list[str]:
    """Return the ``IDENTITY_COLUMNS`` that are present in ``calls``."""
    return [name for name in IDENTITY_COLUMNS if name in calls.columns]


def validate_calls(commands: DataFrame) -> DataFrame:
    """Deduplicate calls by ``seq`` and add ``copies``, ``call_day``, ``is_late`` and ``verdict``.

    ``verdict`` indicates only whether the row is well-formed: ids are not looked up and amounts are not validated.
    """
    kind = F.col("kind")
    is_range_missing = F.col("start_time").isNull() | F.col("end_time").isNull()
    validation_status = (
        F.when(kind.isNull() | ~kind.isin(*codes.KINDS), "UNKNOWN_KIND")
        .when(
            kind.isin(codes.ADD, codes.BID, codes.CANCEL)
            & F.col("product_id").isNull(),
            "MISSING_PRODUCT",
        )
        .when(
            kind.isin(codes.BID, codes.HISTORY) & F.col("customer_id").isNull(),
            "MISSING_CUSTOMER",
        )
        .when((kind == codes.HISTORY) & is_range_missing, "MISSING_RANGE")
        .otherwise(codes.VALID)
    )
    # Rows with the same seq are duplicates, so it is safe to keep any one of them.
    deduplicated = commands.groupBy("seq").agg(
        F.any_value(F.struct("*")).alias("call"), F.count("*").alias("copies")
    )
    deduplicated = deduplicated.select("call.*", "copies")
    return deduplicated.withColumns(
        {
            "call_day": truncate_to_day("ts"),
            "is_late": rules.is_late(),
            "verdict": validation_status,
        }
    )
