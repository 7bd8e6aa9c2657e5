"""Tests for input schema validation and intermediate table storage."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwise.operators import audits
from lotwise.plans.concurrency import run_concurrently
from lotwise.sources import files
from lotwise.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from lotwise.sources.tables import SourceError, load_sources
from tests.building import auction, bid
from tests.comparing import collect_sorted_rows

ORDER_COLUMN_ARRAYS = {
    "sales_order_id": pa.array([1], pa.int32()),
    "customer_id": pa.array([2], pa.int64()),
    "order_date": pa.array(
        [datetime(2023, 3, 12, 2, 30, tzinfo=UTC)], pa.timestamp("us", "UTC")
    ),
    "status": pa.array([5], pa.int16()),
    "sub_total": pa.array([Decimal("10.30")], pa.decimal128(10, 2)),
    "remark": pa.array([None], pa.string()),
}


def load_orders(spark, folder, columns):
    pq.write_table(pa.table(columns), folder / "order_header.parquet")
    return load_sources(spark, str(folder), ["order_header"]).order_header


def test_widens_types_losslessly_and_preserves_utc_timestamps(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    orders_df = load_orders(spark, tmp_path, ORDER_COLUMN_ARRAYS)
    assert collect_sorted_rows(orders_df) == [
        (1, 2, datetime(2023, 3, 12, 2, 30), 5, Decimal("10.3"), None)
    ]


def test_missing_table_raises_error_with_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table product is missing"):
        load_sources(spark, str(tmp_path))


def test_missing_column_raises_error_with_column_name(spark, tmp_path):
    with pytest.raises(SourceError, match="order_header has no column status"):
        load_orders(
            spark,
            tmp_path,
            {
                name: values
                for name, values in ORDER_COLUMN_ARRAYS.items()
                if name != "status"
            },
        )


@pytest.mark.parametrize(
    "money", [pa.array([10.3]), pa.array([Decimal("1.00005")]), pa.array(["10.30"])]
)
def test_lossy_monetary_type_raises_error_with_column_name(spark, tmp_path, money):
    with pytest.raises(SourceError, match="order_header.sub_total"):
        load_orders(spark, tmp_path, {**ORDER_COLUMN_ARRAYS, "sub_total": money})


def test_materializes_intermediate_tables_in_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(10)).inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_within_scope(spark):
    outer_folder = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_folders = run_concurrently(
            spark,
            lambda: create_scratch_folder(spark, "one"),
            lambda: create_scratch_folder(spark, "other"),
        )
        assert all(files.exists(spark, folder) for folder in inner_folders)
    assert files.exists(spark, outer_folder)
    assert not any(files.exists(spark, folder) for folder in inner_folders)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_audits_detect_schema_violations_and_duplicate_keys(tables_of):
    tables = tables_of(
        auctions=[
            auction(1, 1, expire_date=None),
            auction(1, None, status=None, winner_bid=5),
        ],
        bids=[bid(5, 1, None), bid(5, 1, 2)],
        threshold=[
            {"threshold_id": 1, "max_price_ratio": float("nan"), "min_increase": 1}
        ],
    )
    assert collect_sorted_rows(
        audits.row_violations(tables.auctions, tables.bids, tables.threshold)
    ) == [
        ("auctions", 1, "EXPIRY_PRICE_UNPAIRED"),
        ("auctions", 1, "NULL_EXPIRE_DATE"),
        ("auctions", 1, "NULL_STATUS"),
        ("bids", 5, "NULL_BID_AMOUNT"),
        ("threshold", 1, "NULL_CAMPAIGN_END"),
        ("threshold", 1, "NULL_CAMPAIGN_START"),
        ("threshold", 1, "RATIO_OUT_OF_RANGE"),
    ]
    duplicates_df = audits.duplicate_keys(tables.auctions, tables.bids, tables.commands)
    assert collect_sorted_rows(duplicates_df) == [
        ("AUCTION_ID", 1, 2),
        ("BID_ID", 5, 2),
    ]
