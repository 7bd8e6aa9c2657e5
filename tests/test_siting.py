"""Tests for store location recommendations, using sample orders with hand-computed expected results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from lotwise.operators import markets, siting
from lotwise.sources.tables import Tables
from tests.building import amount, product
from tests.comparing import collect_sorted_rows

US, OTHER_US_STATE, CANADA = 1, 2, 3
ON_SALE, DISCONTINUED, SELL_ENDED = 1, 2, 3
MIDYEAR = datetime(2023, 6, 1)
DISCOUNT = amount("0.0001")


@pytest.fixture
def order_book(tables_of):
    def build_tables(
        top_store_city: str | None = "Alder", candidate_city: str | None = "Dogwood"
    ):
        rows_by_table = defaultdict(list)

        def add_customer(
            entity_id_column: str, *addresses: tuple[str | None, int]
        ) -> int:
            customer_id = len(rows_by_table["customer_account"]) + 1
            rows_by_table["customer_account"].append(
                {"customer_id": customer_id, entity_id_column: customer_id}
            )
            for city, state_id in addresses:
                address_id = len(rows_by_table["address"])
                rows_by_table["address"].append(
                    {
                        "address_id": address_id,
                        "city": city,
                        "state_province_id": state_id,
                    }
                )
                rows_by_table["entity_address"].append(
                    {"business_entity_id": customer_id, "address_id": address_id}
                )
            return customer_id

        def add_order(
            customer_id: int,
            price: int,
            status: int = 5,
            order_date: datetime = MIDYEAR,
            product_id: int = ON_SALE,
        ):
            order_id = len(rows_by_table["order_header"])
            header = {
                "customer_id": customer_id,
                "order_date": order_date,
                "status": status,
                "sub_total": amount(price),
            }
            line_item = {
                "product_id": product_id,
                "order_qty": 7,
                "unit_price": amount(price),
                "unit_price_discount": DISCOUNT,
            }
            rows_by_table["order_header"].append({"sales_order_id": order_id, **header})
            rows_by_table["order_detail"].append(
                {"sales_order_id": order_id, "order_detail_id": order_id, **line_item}
            )

        add_order(
            add_customer("store_id", (top_store_city, US)),
            1000,
            order_date=datetime(2019, 1, 1),
        )
        add_order(add_customer("store_id", ("Birch", US)), 5000, status=1)
        add_order(add_customer("person_id", ("Alder", US)), 900)
        add_order(add_customer("person_id", ("Birch", US)), 40, status=1)
        add_order(
            add_customer("person_id", ("Birch", OTHER_US_STATE)),
            30,
            product_id=DISCONTINUED,
        )
        add_order(
            add_customer("person_id", ("Cedar", US), ("Cedar", US)),
            30,
            order_date=datetime(2022, 12, 31),
        )
        candidate_customer_id = add_customer("person_id", (candidate_city, US))
        add_order(candidate_customer_id, 45)
        add_order(candidate_customer_id, 500, order_date=datetime(2022, 12, 30))
        add_order(candidate_customer_id, 500, product_id=SELL_ENDED)
        add_order(
            candidate_customer_id, 500, status=6, order_date=datetime(2023, 12, 31)
        )
        add_order(add_customer("person_id", ("Elm", CANADA)), 800)

        past_date = datetime(2023, 1, 1)
        products = [
            product(ON_SALE),
            product(DISCONTINUED, discontinued_date=past_date),
            product(SELL_ENDED, sell_end_date=past_date),
        ]
        country_by_state = {US: "US", OTHER_US_STATE: "US", CANADA: "CA"}
        states = [
            {"state_province_id": state_id, "country_region_code": code}
            for state_id, code in country_by_state.items()
        ]
        return tables_of(product=products, state_province=states, **rows_by_table)

    return build_tables


def test_merges_same_name_cities_and_counts_sales_once_per_address(order_book):
    recommendations_df = siting.recommend_cities(order_book(), k=3, n_stores=1)
    assert recommendations_df.collect() == [
        ("Birch", 50),
        ("Cedar", 40),
        ("Dogwood", 35),
    ]


def test_filters_recommendations_by_country(order_book):
    assert collect_sorted_rows(siting.recommend_cities(order_book(), country="CA")) == [
        ("Elm", 790)
    ]


def test_top_store_with_null_city_excludes_entire_country(order_book):
    tables = order_book(top_store_city=None)
    assert siting.recommend_cities(tables).isEmpty()
    assert collect_sorted_rows(siting.recommend_cities_by_country(tables)) == [
        ("CA", 1, "Elm", 790)
    ]


def test_null_city_is_recommended_only_without_exclusions(order_book):
    result_df = siting.analyze_siting_sensitivity(
        order_book(candidate_city=None), store_counts=[0, 1], year_counts=[1], k=9
    )
    expected_without_exclusions = [(0, None), (0, "Alder"), (0, "Birch"), (0, "Cedar")]
    assert collect_sorted_rows(result_df, "n_stores", "city") == [
        *expected_without_exclusions,
        (1, "Birch"),
        (1, "Cedar"),
    ]


def test_normalization_excludes_spelling_variants_of_top_store_city(spark, order_book):
    raw_tables = order_book(top_store_city="ALDER ")
    normalized_tables = Tables(
        spark, raw_tables.folder, address=markets.normalize_address_cities(raw_tables)
    )
    assert siting.recommend_cities(raw_tables, k=1, n_stores=1).collect() == [
        ("Alder", 890)
    ]
    assert siting.recommend_cities(normalized_tables, k=1, n_stores=1).collect() == [
        ("Birch", 50)
    ]


def test_net_margin_separates_same_name_cities_and_counts_sales_once(order_book):
    recommendations = siting.recommend_places_on_net_margin(order_book()).collect()
    assert recommendations == [
        (US, "Dogwood", amount("244.9685")),
        (US, "Birch", amount("209.9720")),
    ]
