"""Tests that built-in queries exactly match their reference SQL, where it exists."""

from __future__ import annotations

import pytest

from lotwise.queries.index import all_queries
from tests.comparing import assert_matches_sql, run_sql, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
SKEW_AWARE_QUERIES = [
    "place_bids",
    "list_clearance_stock",
    "bid_history",
    "bid_history_as_of",
    "auction_change_feed",
    "bid_rule_audit",
    "overlapping_auctions",
    "city_margin_ranking",
    "city_assortment",
    "migrate_auction_store",
    "runner_up_offers",
    "auction_vs_retail_price",
    "relisting_runs",
    "open_auctions_by_hour",
    "stream_bidder_sessions",
    "stream_listing_response",
    "outbid_notices",
    "linked_accounts",
    "bidder_rings",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, folder), folder, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_tables_in_non_utc_time_zone(
    spark, messy, configure, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    reference_sql = get_reference_sql(QUERIES[name])
    assert run_sql(messy, reference_sql)[
        1
    ], "the messy tables should give this query some rows"
    assert_matches_sql(QUERIES[name](spark, messy), messy, reference_sql)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_when_hot_keys_are_split(spark, messy, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, messy), messy, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, tables_of, name):
    folder = tables_of().folder
    reference_sql = get_reference_sql(QUERIES[name])
    result_df = QUERIES[name](spark, folder)
    if reference_sql:
        assert_matches_sql(result_df, folder, reference_sql)
    else:
        assert result_df.isEmpty()


def test_recommend_cities_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, messy, capsys
):
    QUERIES["recommend_cities"](spark, messy).explain("formatted")
    plan = capsys.readouterr().out
    for pushed_filter in (
        "In(status, [1,2,5])",
        "IsNull(sell_end_date)",
        "EqualTo(country_region_code,US)",
    ):
        assert pushed_filter in plan
    for unexpected_text in (
        "remark",
        "address_line",
        "Python",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert unexpected_text not in plan
