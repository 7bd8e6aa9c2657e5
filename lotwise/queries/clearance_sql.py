"""DuckDB SQL for the clearance queries."""

from lotwise.queries.catalog_sql import CATALOG_CTE, STOCK_ON_HAND
from lotwise.queries.settlement_sql import CLOSED_AUCTIONS_CTE

_DEMAND_CTE = """
demand AS (FROM order_detail JOIN order_header USING (sales_order_id) WHERE status IN (1, 2, 5))"""

SLOW_MOVING_STOCK = f"""
WITH {CATALOG_CTE}, {_DEMAND_CTE},
cutoff AS (SELECT max(order_date) - INTERVAL 1 YEAR AS since FROM order_header)
SELECT product_id, stock, coalesce(sum(order_qty) FILTER (order_date >= since), 0)::BIGINT AS units_sold,
       ((stock - units_sold) * standard_cost)::DECIMAL(38,4) AS excess_cost, max(order_date) AS last_sold
FROM cutoff, catalogue LEFT JOIN demand USING (product_id)
WHERE eligible GROUP BY product_id, stock, standard_cost HAVING stock > units_sold
"""

STOCK_AFTER_SETTLEMENT = f"""
WITH {CLOSED_AUCTIONS_CTE}
SELECT product_id, coalesce(stock, 0) AS stock_before, coalesce(sold, 0) AS units_sold,
       stock_before - units_sold AS stock_after, coalesce(held, 0) AS units_reserved,
       stock_after < units_reserved AS is_short
FROM ({STOCK_ON_HAND})
FULL JOIN (SELECT product_id, count(*) AS sold FROM closed WHERE price IS NOT NULL GROUP BY ALL) USING (product_id)
FULL JOIN (SELECT product_id, count(*) AS held FROM auctions WHERE status = 'Active' GROUP BY ALL) USING (product_id)
WHERE product_id IS NOT NULL
"""

RUNNER_UP_OFFERS = f"""
WITH {CLOSED_AUCTIONS_CTE},
best AS (
    SELECT product_id, customer_id, bid_id, bid_amount
    FROM bids b JOIN closed a USING (auction_id)
    WHERE NOT EXISTS (FROM closed w WHERE w.product_id = a.product_id AND w.winner_id = b.customer_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, customer_id ORDER BY bid_amount DESC, bid_id) = 1
)
SELECT product_id, customer_id,
       row_number() OVER (PARTITION BY product_id ORDER BY bid_amount DESC, bid_id) AS rank,
       bid_id, bid_amount AS offer_price
FROM best JOIN ({STOCK_AFTER_SETTLEMENT}) USING (product_id)
QUALIFY rank <= stock_after
"""

CLEARANCE_ROLLUP = f"""
WITH {CLOSED_AUCTIONS_CTE}
SELECT CASE grouping(category, make_flag) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, make_flag, count(*) AS auction_count, count(price) AS sold_count,
       count(price) / count(*) AS sell_through, coalesce(sum(price), 0) AS revenue,
       coalesce(sum(price - standard_cost), 0) AS margin, coalesce(sum(list_price - price), 0) AS markdown
FROM closed JOIN product USING (product_id)
GROUP BY ROLLUP (category, make_flag) HAVING count(*) > 0
"""

AUCTION_VS_RETAIL_PRICE = f"""
WITH {CLOSED_AUCTIONS_CTE}, {_DEMAND_CTE}
SELECT auction_id, a.product_id, price AS winning_price, count(unit_price) AS retail_lines,
       avg(unit_price) AS mean_retail_price, price / nullif(avg(unit_price), 0) AS price_ratio
FROM closed a
LEFT JOIN demand d
    ON d.product_id = a.product_id AND order_date >= start_date - INTERVAL 90 DAY AND order_date < start_date
WHERE price IS NOT NULL AND a.product_id IS NOT NULL
GROUP BY auction_id, a.product_id, price
"""

RELISTING_RUNS = """
SELECT product_id, run_no, count(*) AS listings, count(winner_bid) > 0 AS sold, min(start_date) AS first_start,
       arg_max(expire_date, turn) AS last_expiry,
       (arg_max(initial_bid_price, turn) - arg_min(initial_bid_price, turn))::DECIMAL(19,4) AS opening_change
FROM (
    SELECT *, row_number() OVER in_order AS turn,
           1 + count(winner_bid) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_no
    FROM auctions WHERE status = 'Closed' AND product_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY start_date, auction_id)
)
GROUP BY product_id, run_no
"""

OPEN_AUCTIONS_BY_HOUR = """
WITH spans AS (SELECT start_date, least(expire_date, end_date) AS stop FROM auctions WHERE stop > start_date),
moves AS (SELECT start_date AS moment, 1 AS step FROM spans UNION ALL SELECT stop, -1 FROM spans)
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS opened,
       count(*) FILTER (step = -1) AS stopped, (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS open_after
FROM moves GROUP BY hour_start
"""

CLEARANCE_BUNDLES = f"""
WITH {CATALOG_CTE}, {_DEMAND_CTE},
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT sales_order_id, product_id FROM demand)
)
SELECT a.product_id, row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank,
       b.product_id AS partner_id, count(*) AS shared_orders, count(*) / a.orders AS confidence
FROM items a JOIN items b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
WHERE a.product_id IN (SELECT product_id FROM catalogue WHERE eligible)
GROUP BY a.product_id, a.orders, b.product_id HAVING count(*) >= 2
QUALIFY rank <= 3
"""
