"""Test models and approximate aggregations for holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.functions.timestamps import at
from lotwise.models import pricing, recommendations
from lotwise.queries import models, traffic
from lotwise.queries.catalog_sql import CATALOG_CTE
from lotwise.queries.settlement_sql import CLOSED_AUCTIONS_CTE
from lotwise.sources.tables import Tables
from tests.building import auction, bid, call, november_datetime, product, write_rows
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

OCTOBER_15 = datetime(2023, 10, 15)
BIDS_PRODUCT_JOIN_SQL = (
    "bids JOIN auctions USING (auction_id) JOIN product USING (product_id)"
)


@pytest.fixture(params=["sf0.1", "messy"])
def folder(request, data_root, messy) -> str:
    return messy if request.param == "messy" else str(data_root / request.param)


def select(folder, statement: str) -> list[tuple]:
    return run_sql(str(folder), statement)[1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sale_model_beats_base_rate_on_holdout(spark, data_root, scale):
    [(base_rate,)] = select(
        data_root / scale,
        """SELECT avg((winner_bid IS NOT NULL)::INT) FROM auctions JOIN product USING (product_id)
           WHERE status = 'Closed' AND start_date < '2023-10-15'""",
    )
    rows = models.predict_auction_sale(spark, str(data_root / scale)).collect()
    assert all(0 <= row.sale_probability <= 1 for row in rows)
    brier_score = np.mean([(row.sale_probability - row.sold) ** 2 for row in rows])
    assert brier_score < 0.8 * np.mean([(base_rate - row.sold) ** 2 for row in rows])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_beats_mean_ratio_baseline_on_holdout(spark, data_root, scale):
    sales = select(
        data_root / scale,
        f"""WITH {CLOSED_AUCTIONS_CTE} SELECT auction_id, list_price::DOUBLE, price / list_price, start_date
            FROM closed JOIN product USING (product_id) WHERE price IS NOT NULL AND list_price > 0""",
    )
    mean_ratio = np.mean([ratio for _, _, ratio, start in sales if start < OCTOBER_15])
    predictions_df = models.predict_winning_price(spark, str(data_root / scale))
    predicted_prices = dict(
        collect_sorted_rows(predictions_df, "auction_id", "predicted_price")
    )
    holdout = [
        (predicted_prices.pop(auction_id) / list_price, ratio)
        for auction_id, list_price, ratio, start in sales
        if start >= OCTOBER_15
    ]
    assert not predicted_prices
    mse = np.mean(
        [(predicted_ratio - ratio) ** 2 for predicted_ratio, ratio in holdout]
    )
    assert mse < 0.7 * np.mean([(mean_ratio - ratio) ** 2 for _, ratio in holdout])


def test_holdout_labels_do_not_leak_into_predictions(spark, messy):
    tables = Tables(spark, messy)
    is_holdout = F.col("start_date") >= at(OCTOBER_15)
    masked_df = tables.auctions.withColumn(
        "winner_bid", F.when(~is_holdout, F.col("winner_bid"))
    )
    sale_predictions = [
        pricing.predict_auction_sale(df, tables.product, OCTOBER_15)
        for df in (tables.auctions, masked_df)
    ]
    assert_same_rows(
        *(
            collect_sorted_rows(df, "auction_id", "sale_probability")
            for df in sale_predictions
        )
    )
    assert all(0 <= row.sale_probability <= 1 for row in sale_predictions[0].collect())

    is_holdout_bid = F.col("auction_id").isin(
        tables.auctions.where(is_holdout).select("auction_id")
    )
    perturbed_df = tables.bids.withColumn(
        "bid_amount", F.col("bid_amount") + is_holdout_bid.cast("int")
    )
    price_predictions = [
        pricing.predict_winning_price(
            tables.auctions, bids_df, tables.product, OCTOBER_15
        )
        for bids_df in (tables.bids, perturbed_df)
    ]
    assert_same_rows(
        *(
            collect_sorted_rows(df, "auction_id", "predicted_price")
            for df in price_predictions
        )
    )
    assert all(
        math.isfinite(row.predicted_price) for row in price_predictions[0].collect()
    )


def test_predictions_with_empty_and_single_row_training_sets(spark, tables_of):
    holdout_auction = auction(1, 1, status="Closed", winner_bid=7)
    train_auction = auction(2, 1, status="Closed", winner_bid=8)
    rows = {"product": [product(1)], "bids": [bid(7, 1, 60), bid(8, 2, 70)]}
    folder = tables_of(auctions=[holdout_auction], **rows).folder
    assert collect_sorted_rows(models.predict_auction_sale(spark, folder)) == [
        (1, True, 0.5)
    ]
    assert collect_sorted_rows(models.predict_winning_price(spark, folder)) == [
        (1, 60, 50.62)
    ]

    folder = tables_of(
        auctions=[
            holdout_auction,
            {**train_auction, "start_date": datetime(2023, 9, 1)},
        ],
        **rows,
    ).folder
    assert (
        0.5 < models.predict_auction_sale(spark, folder).first().sale_probability <= 1
    )
    assert models.predict_winning_price(
        spark, folder
    ).first().predicted_price == pytest.approx(70)


def test_price_recommendations_cover_eligible_products_within_bounds(spark, folder):
    eligible_sql = f"""WITH {CATALOG_CTE}
                   SELECT product_id, floor_price, cap_price, standard_cost FROM catalogue WHERE eligible"""
    prices_by_product = {
        product_id: prices for product_id, *prices in select(folder, eligible_sql)
    }
    for row in models.opening_price_advice(spark, folder).collect():
        floor, cap, cost = prices_by_product.pop(row.product_id)
        assert floor <= row.opening_price <= cap and 1 <= row.duration_days <= 13
        assert float(row.opening_price) <= row.expected_price <= float(cap)
        assert row.expected_margin == pytest.approx(
            row.sale_probability * (row.expected_price - float(cost))
        )
    assert not prices_by_product


def test_price_recommendations_maximize_expected_margin(spark, messy):
    tables = Tables(spark, messy)
    options_df = pricing.score_listing_options(
        tables.auctions, tables.bids, tables, tables.settings()
    )
    options_by_product = defaultdict(list)
    for row in options_df.collect():
        options_by_product[row.product_id].append(row)
    assert all(len(options) == 11 * 6 for options in options_by_product.values())
    best_options = [
        max(
            options,
            key=lambda row: (
                row.expected_margin,
                -row.opening_price,
                -row.duration_days,
            ),
        )
        for options in options_by_product.values()
    ]
    assert_same_rows(models.opening_price_advice(spark, messy).collect(), best_options)


def test_sale_model_distinguishes_rare_categories_at_high_cardinality(spark, tables_of):
    train_fields = {
        "status": "Closed",
        "start_date": datetime(2023, 9, 13),
        "expire_date": datetime(2023, 9, 20),
    }
    train_samples = [(f"usual {n % 148}", n // 148 % 2) for n in range(148 * 24)] + [
        ("never", 0),
        ("always", 1),
    ] * 20
    products = [
        product(n, category=category) for n, (category, _) in enumerate(train_samples)
    ]
    auctions = [
        auction(n, n, winner_bid=sold or None, **train_fields)
        for n, (_, sold) in enumerate(train_samples)
    ]
    for product_id, category in ((-2, "never"), (-1, "always")):
        products.append(product(product_id, category=category))
        auctions.append(auction(product_id, product_id, status="Closed"))
    predictions_df = models.predict_auction_sale(
        spark, tables_of(product=products, auctions=auctions).folder
    )
    (_, never_sold_prob), (_, always_sold_prob) = collect_sorted_rows(
        predictions_df, "auction_id", "sale_probability"
    )
    assert never_sold_prob < 0.2 and always_sold_prob > 0.8


def test_price_model_learns_prices_far_above_list_price(spark, tables_of):
    start_dates = {1: datetime(2023, 9, 1), 2: november_datetime(13)}
    auctions = [
        auction(n, 1, status="Closed", winner_bid=n, start_date=start)
        for n, start in start_dates.items()
    ]
    folder = tables_of(
        product=[product(1)], auctions=auctions, bids=[bid(1, 1, 900), bid(2, 2, 60)]
    ).folder
    assert models.predict_winning_price(
        spark, folder
    ).first().predicted_price == pytest.approx(900)


def test_segments_are_compact_and_assign_bidders_to_nearest_centroid(spark, folder):
    rows = models.bidder_segments(spark, folder).collect()
    profiles_sql = """SELECT customer_id, count(*), count(DISTINCT auction_id),
                         avg((bid_date >= expire_date - INTERVAL 5 MINUTE)::INT)
                  FROM bids JOIN auctions USING (auction_id) GROUP BY ALL"""
    assert_same_rows([row[:4] for row in rows], select(folder, profiles_sql))

    features = np.array(
        [
            (math.log(row.bid_count), math.log(row.auction_count), row.late_share)
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = [features[labels == label].mean(axis=0) for label in range(5)]
    distances = np.stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(rows)), labels].sum() <= 0.3 * (features**2).sum()


def test_fewer_distinct_bidders_than_segments(spark, tables_of):
    bids = [
        bid(1, 1, 60, customer_id=1),
        bid(2, 1, 61, customer_id=2),
        bid(3, 1, 62, customer_id=3),
    ]
    one_profile_tables = tables_of(auctions=[auction(1, 1)], bids=bids)
    assert collect_sorted_rows(
        models.bidder_segments(spark, one_profile_tables.folder), "segment"
    ) == [(0,), (0,), (0,)]
    two_profile_tables = tables_of(
        auctions=[auction(1, 1)], bids=[*bids, bid(4, 1, 63, customer_id=3)]
    )
    assert collect_sorted_rows(
        models.bidder_segments(spark, two_profile_tables.folder), "segment"
    ) == [(0,), (0,), (1,)]


def test_recommendations_are_unseen_complete_and_beat_random_baseline(spark, folder):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    bids = select(
        folder,
        f"SELECT customer_id, product_id, bid_date < '2023-11-01' FROM {BIDS_PRODUCT_JOIN_SQL}",
    )
    for customer_id, item, is_train in bids:
        (train_items if is_train else holdout_items)[customer_id].add(item)
    active_rows = select(
        folder,
        "SELECT product_id FROM auctions JOIN product USING (product_id) WHERE status = 'Active'",
    )
    active_items = {item for (item,) in active_rows}
    for customer_id, *recommendation in collect_sorted_rows(
        models.recommend_auctions(spark, folder)
    ):
        recs_by_customer[customer_id].append(recommendation)

    hits = baseline_hits = 0
    for customer_id, seen_items in train_items.items():
        candidates = active_items - seen_items
        ranks, items, scores = zip(*recs_by_customer.pop(customer_id))
        assert list(ranks) == list(range(1, min(5, len(candidates)) + 1))
        assert len(candidates.intersection(items)) == len(items)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += len(holdout_items[customer_id].intersection(items))
        baseline_hits += (
            len(items) * len(holdout_items[customer_id] & candidates) / len(candidates)
        )
    assert not recs_by_customer
    assert len(train_items) < 2000 or hits >= 5 * baseline_hits


def test_recommendations_are_unaffected_by_holdout_bids_or_slicing(
    spark, messy, request
):
    tables = Tables(spark, messy)
    expected = collect_sorted_rows(
        recommendations.recommend_auctions(
            tables.bids, tables.auctions, tables.product, november_datetime(1)
        )
    )
    request.getfixturevalue("as_if_large")
    train_bids_df = tables.bids.where(F.col("bid_date") < at(november_datetime(1)))
    sliced_df = recommendations.recommend_auctions(
        train_bids_df, tables.auctions, tables.product, november_datetime(1)
    )
    assert_same_rows(collect_sorted_rows(sliced_df), expected)


def test_recommends_all_unseen_products_when_few_remain(tables_of):
    product_ids = range(1, 41)
    bids = [bid(n, n, 60) for n in product_ids if n not in (3, 17, 29)]
    tables = tables_of(
        product=[product(n) for n in product_ids],
        auctions=[auction(n, n) for n in product_ids],
        bids=bids,
    )
    recs_df = recommendations.recommend_auctions(
        tables.bids, tables.auctions, tables.product, november_datetime(20)
    )
    assert collect_sorted_rows(recs_df, "product_id") == [(3,), (17,), (29,)]


def test_suspicion_scores_flag_bots_shill_bidding_and_self_outbidding(spark, tmp_path):
    def build_bid_commands(
        first_seq: int, product_id: int, customer_ids: list[int], interval: timedelta
    ) -> list[dict]:
        return [
            call(
                first_seq + i,
                november_datetime(14) + i * interval,
                "bid",
                product_id,
                customer_id=customer_id,
            )
            for i, customer_id in enumerate(customer_ids)
        ]

    hour = timedelta(hours=1)
    commands = [
        *build_bid_commands(100, 1, [1, 2] * 20, hour),
        *build_bid_commands(200, 2, [3, 4] * 20, hour),
        *build_bid_commands(300, 3, [5] * 20, hour),
        *build_bid_commands(400, 9, [6] * 40, timedelta(seconds=1)),
        *build_bid_commands(500, 9, [7, None], hour),
    ]
    accounts = [
        {"customer_id": n, "person_id": 3 if n == 4 else n} for n in range(1, 7)
    ]
    rows_by_table = {
        "commands": commands,
        "customer_account": accounts,
        "auctions": [auction(n, n) for n in (1, 2, 3)],
    }
    for table in (*rows_by_table, "bids", "entity_address"):
        write_rows(tmp_path / f"{table}.parquet", table, rows_by_table.get(table, []))
    scored = {
        row.customer_id: row
        for row in models.suspicious_bidders(spark, str(tmp_path)).collect()
    }
    flagged = {
        customer_id: row.main_sign
        for customer_id, row in scored.items()
        if row.score > 0.3
    }
    assert flagged == {
        3: "linked_share",
        4: "linked_share",
        5: "self_outbid_share",
        6: "rapid_share",
    }
    assert scored[1].score == scored[2].score == 0 < scored[7].score < 0.05


def test_approx_distinct_bidders_error_is_within_five_percent(spark, folder):
    exact_counts = select(
        folder,
        """SELECT ['day', 'category', NULL, 'total'][grouping(category, ts::DATE) + 1], category, ts::DATE,
                  count(DISTINCT customer_id)
           FROM commands JOIN product USING (product_id)
           WHERE kind = 'bid' AND customer_id IS NOT NULL GROUP BY ROLLUP (category, ts::DATE)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(traffic.approx_distinct_bidders(spark, folder))
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_counts
    )


def test_approx_quantiles_rank_error_is_within_half_a_percent(spark, folder):
    ratios_sql = f"""SELECT category, list(bid_amount / list_price) FROM {BIDS_PRODUCT_JOIN_SQL}
                       WHERE list_price > 0 GROUP BY ALL"""
    ratios_by_category = dict(select(folder, ratios_sql))
    for row in traffic.approx_bid_quantiles(spark, folder).collect():
        values = np.array(ratios_by_category.pop(row.category))
        assert row.bid_count == len(values)
        for quantile, estimate in zip((0.10, 0.50, 0.90, 0.99), row[2:]):
            assert np.mean(values < estimate - 1e-12) <= quantile + 0.005
            assert np.mean(values <= estimate + 1e-12) >= quantile - 0.005
    assert not ratios_by_category
