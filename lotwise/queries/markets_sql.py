"""DuckDB SQL for the market queries."""

from lotwise.queries.siting_sql import SALES_CTES

SITING_ORDER_COVERAGE = f"""
WITH {SALES_CTES},
home_links AS (
    SELECT business_entity_id AS person_id, count(*) AS n FROM links WHERE country_region_code = 'US' GROUP BY ALL
)
SELECT CASE WHEN status NOT IN (1, 2, 5) THEN 'STATUS'
            WHEN NOT is_recent THEN 'TOO_OLD'
            WHEN c.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
            WHEN c.person_id IS NULL THEN 'NO_PERSON'
            WHEN n IS NULL THEN 'NO_US_ADDRESS'
            WHEN sales_order_id NOT IN (SELECT sales_order_id FROM lines) THEN 'NO_LINE'
            WHEN n = 1 THEN 'COUNTED_ONCE'
            ELSE 'COUNTED_REPEATEDLY' END AS reason,
       count(*) AS order_count, sum(sub_total) AS sub_total
FROM orders o LEFT JOIN customer_account c ON c.customer_id = o.customer_id LEFT JOIN home_links USING (person_id)
GROUP BY reason
"""

CITY_ASSORTMENT = f"""
WITH {SALES_CTES}
SELECT city, row_number() OVER (PARTITION BY city ORDER BY margin DESC, product_id)::INT AS rank,
       product_id, margin, units
FROM (
    SELECT city, product_id, sum(margin) AS margin, sum(order_qty)::BIGINT AS units
    FROM home_sales WHERE is_recent AND city IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 5
"""

CITY_MARGIN_TREND = f"""
WITH {SALES_CTES},
sold AS (
    SELECT city, date_trunc('month', order_date)::DATE AS order_month, latest, sum(margin) AS margin
    FROM home_sales WHERE city IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT city, unnest(generate_series(min(order_month), max(latest), INTERVAL 1 MONTH))::DATE AS order_month
    FROM sold GROUP BY city
)
SELECT *, sum(margin) OVER (over_time ROWS 11 PRECEDING) AS trailing_year, lag(margin, 12) OVER over_time AS year_ago
FROM (SELECT city, order_month, coalesce(margin, 0) AS margin FROM calendar LEFT JOIN sold USING (city, order_month))
WINDOW over_time AS (PARTITION BY city ORDER BY order_month)
"""

FORECAST_CITY_MARGIN = f"""
WITH {SALES_CTES},
sold AS (
    SELECT city, 25 - date_diff('month', order_date, latest) AS x, sum(margin) AS margin
    FROM home_sales WHERE city IS NOT NULL AND x BETWEEN 1 AND 24 GROUP BY ALL
),
points AS (
    SELECT city, x, coalesce(margin, 0) AS y
    FROM (SELECT city, unnest(range(1, 25)) AS x FROM sold GROUP BY city) LEFT JOIN sold USING (city, x)
)
SELECT city, sum(y) FILTER (x > 12) AS last_year_margin, regr_slope(y, x) AS monthly_trend,
       12 * (regr_intercept(y, x) + 30.5 * regr_slope(y, x)) AS forecast_margin
FROM points GROUP BY city
"""

CHANNEL_REVENUE_ROLLUP = f"""
WITH {SALES_CTES},
homes AS (FROM links QUALIFY row_number() OVER (PARTITION BY business_entity_id ORDER BY address_id) = 1)
SELECT CASE grouping(country_region_code, state_province_id)
           WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country_region_code, state_province_id, count(*) AS order_count,
       sum(if(store_id IS NULL, 0, sub_total)) AS store_revenue,
       sum(if(store_id IS NULL, sub_total, 0)) AS individual_revenue,
       count(DISTINCT store_id) AS stores, count(DISTINCT person_id) FILTER (store_id IS NULL) AS individuals
FROM orders JOIN customer_account USING (customer_id)
JOIN homes ON business_entity_id = coalesce(store_id, person_id)
WHERE status IN (2, 5)
GROUP BY ROLLUP (country_region_code, state_province_id) HAVING count(*) > 0
"""

CITY_NAME_CONFLICTS = """
WITH spelt AS (
    SELECT city, state_province_id, lower(trim(nfc_normalize(city), ' ')) AS folded_city,
           count(*) OVER (PARTITION BY city) AS uses
    FROM address JOIN state_province USING (state_province_id) WHERE country_region_code = 'US'
)
SELECT folded_city, count(DISTINCT city) AS spellings, count(DISTINCT state_province_id) AS states,
       count(*) AS addresses, first(city ORDER BY uses DESC, city) AS usual_spelling
FROM spelt WHERE folded_city <> '' GROUP BY folded_city HAVING spellings > 1 OR states > 1
"""
