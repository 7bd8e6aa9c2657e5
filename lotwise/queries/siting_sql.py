"""DuckDB SQL for the siting queries, plus the sales CTEs shared with other queries."""

SALES_CTES = """
links AS (
    FROM entity_address JOIN address USING (address_id) JOIN state_province USING (state_province_id)
),
orders AS (
    SELECT *, max(order_date) OVER () AS latest, order_date >= latest - INTERVAL 1 YEAR AS is_recent
    FROM order_header
),
lines AS (
    SELECT *, unit_price - standard_cost AS margin
    FROM order_detail JOIN orders USING (sales_order_id) JOIN product USING (product_id)
    JOIN customer_account USING (customer_id)
    WHERE status IN (1, 2, 5) AND sell_end_date IS NULL
),
person_sales AS (FROM lines JOIN links ON business_entity_id = person_id),
reseller_sales AS (
    FROM orders JOIN customer_account USING (customer_id) JOIN links ON business_entity_id = store_id
    WHERE status IN (2, 5)
),
home_sales AS (FROM person_sales WHERE country_region_code = 'US'),
home_revenue AS (
    SELECT store_id, city, sum(sub_total) AS revenue
    FROM reseller_sales WHERE country_region_code = 'US' GROUP BY ALL
),
protected AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, store_id, city NULLS FIRST)::INT AS rank, *
    FROM home_revenue QUALIFY rank <= 30
)"""


def _build_open_cities_sql(scenarios_sql: str) -> str:
    """Build SQL that ranks non-excluded cities per scenario (``country``, ``n_stores``, ``years``, ``until`` date)."""
    return f"""
WITH {SALES_CTES},
scenarios AS MATERIALIZED (SELECT *, row_number() OVER () AS scenario FROM ({scenarios_sql})),
excluded AS (
    SELECT scenario, city
    FROM scenarios JOIN reseller_sales ON country_region_code = country AND order_date <= until
    GROUP BY scenario, n_stores, store_id, city
    QUALIFY n_stores >= row_number() OVER (
        PARTITION BY scenario ORDER BY sum(sub_total) DESC, store_id, city NULLS FIRST
    )
),
margins AS (
    SELECT scenario, city, sum(margin) AS total_gross_margin
    FROM scenarios JOIN person_sales ON country_region_code = country
    WHERE order_date BETWEEN until - to_years(years) AND until
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY total_gross_margin DESC, city NULLS FIRST)::INT AS rank
FROM margins m JOIN scenarios USING (scenario)
WHERE city NOT IN (SELECT city FROM excluded e WHERE e.scenario = m.scenario)
"""


_LATEST_ORDER_DATE = "(SELECT max(order_date) FROM order_header) AS until"
_OPEN_CITIES_DEFAULT = _build_open_cities_sql(
    f"SELECT 'US' AS country, 30 AS n_stores, 1 AS years, {_LATEST_ORDER_DATE}"
)
_OPEN_CITIES_BY_COUNTRY = _build_open_cities_sql(
    f"SELECT DISTINCT country_region_code AS country, 30 AS n_stores, 1 AS years, {_LATEST_ORDER_DATE} FROM state_province"
)
_OPEN_CITIES_BY_SETTING = _build_open_cities_sql(
    f"""SELECT 'US' AS country, n_stores, years, {_LATEST_ORDER_DATE}
        FROM (VALUES (0), (10), (30), (100), (300)) n(n_stores), (VALUES (1), (2)) y(years)"""
)
_OPEN_CITIES_BY_QUARTER = _build_open_cities_sql(
    """SELECT 'US' AS country, 30 AS n_stores, 1 AS years, max(order_date) AS until,
              date_trunc('quarter', order_date)::DATE AS quarter_start
       FROM order_header GROUP BY quarter_start"""
)

EXCLUDE_CITIES = f"SELECT city, total_gross_margin FROM ({_OPEN_CITIES_DEFAULT})"

RECOMMEND_CITIES = f"{EXCLUDE_CITIES} WHERE rank <= 2"

RECOMMEND_CITIES_RESPELT = f"""
WITH spellings AS (
    SELECT city, lower(trim(nfc_normalize(city), ' ')) AS folded, count(*) AS uses
    FROM address JOIN state_province USING (state_province_id)
    WHERE country_region_code = 'US' AND folded <> ''
    GROUP BY ALL
),
respelt AS (
    SELECT address_id, state_province_id, usual AS city
    FROM address JOIN (
        SELECT city, first(city) OVER (PARTITION BY folded ORDER BY uses DESC, city) AS usual FROM spellings
    ) USING (city)
)
FROM (WITH address AS (FROM respelt) {RECOMMEND_CITIES})
"""

RECOMMEND_CITIES_BY_COUNTRY = f"""
SELECT country AS country_region_code, rank, city, total_gross_margin FROM ({_OPEN_CITIES_BY_COUNTRY}) WHERE rank <= 2
"""

SITING_SENSITIVITY = f"SELECT n_stores, years, rank, city, total_gross_margin FROM ({_OPEN_CITIES_BY_SETTING}) WHERE rank <= 2"

SITING_BACKTEST = f"SELECT quarter_start, rank, city, total_gross_margin FROM ({_OPEN_CITIES_BY_QUARTER}) WHERE rank <= 2"

RECOMMEND_CITIES_NET_MARGIN = f"""
WITH {SALES_CTES},
places AS (
    SELECT DISTINCT business_entity_id, state_province_id, city
    FROM links WHERE country_region_code = 'US' AND city IS NOT NULL
),
taken AS (
    SELECT state_province_id, city
    FROM orders JOIN customer_account USING (customer_id) JOIN places ON business_entity_id = store_id
    WHERE status IN (2, 5)
    GROUP BY store_id, state_province_id, city
    ORDER BY sum(sub_total) DESC, store_id, state_province_id, city LIMIT 30
)
SELECT state_province_id, city,
       sum(order_qty * (unit_price * (1 - unit_price_discount) - standard_cost))::DECIMAL(38,4) AS net_margin
FROM lines JOIN places ON business_entity_id = person_id ANTI JOIN taken USING (state_province_id, city)
WHERE is_recent GROUP BY ALL ORDER BY net_margin DESC, state_province_id, city LIMIT 2
"""

CITY_MARGIN_RANKING = f"""
WITH {SALES_CTES}
SELECT city, sum(margin) AS total_gross_margin, count(*) AS line_count, count(DISTINCT customer_id) AS buyers,
       rank() OVER (ORDER BY sum(margin) DESC) AS margin_rank,
       (SELECT count(*) FROM protected p WHERE p.city = s.city) AS top_store_count
FROM home_sales s WHERE is_recent AND city IS NOT NULL GROUP BY city
"""

GREEDY_STORE_SITES = f"""
WITH RECURSIVE {SALES_CTES},
reach AS MATERIALIZED (
    SELECT DISTINCT person_id, city, worth
    FROM (SELECT person_id, sum(margin) AS worth FROM lines WHERE is_recent GROUP BY ALL)
    JOIN links ON business_entity_id = person_id ANTI JOIN protected USING (city)
    WHERE country_region_code = 'US' AND city IS NOT NULL
),
plan AS (
    SELECT 0 AS pick, []::VARCHAR[] AS chosen, 0::BIGINT AS new_people, 0::DECIMAL(38,4) AS added_margin
    UNION ALL (
        SELECT pick + 1, list_append(chosen, city), count(*), sum(worth)
        FROM plan, reach r
        WHERE pick < 5
          AND NOT EXISTS (FROM reach o WHERE o.person_id = r.person_id AND list_contains(chosen, o.city))
        GROUP BY pick, chosen, city ORDER BY sum(worth) DESC, city LIMIT 1
    )
)
SELECT pick, chosen[-1] AS city, new_people, added_margin FROM plan WHERE pick > 0
"""

TOP_STORES = f"WITH {SALES_CTES} SELECT * FROM protected"

STORE_REVENUE = f"WITH {SALES_CTES} SELECT * FROM home_revenue"

RECENT_ORDERS = f"""
WITH {SALES_CTES} SELECT * EXCLUDE (latest, is_recent) FROM orders WHERE is_recent AND status IN (1, 2, 5)
"""

INDIVIDUAL_SALES = f"""
WITH {SALES_CTES}
SELECT order_detail_id, address_id, address_type, sales_order_id, customer_id, product_id,
       date_trunc('month', order_date)::DATE AS order_month, state_province_id, city,
       margin::DECIMAL(19,4) AS margin
FROM home_sales WHERE is_recent
"""

STORE_SALES = f"""
WITH {SALES_CTES}
SELECT sales_order_id, address_id, address_type, store_id, city, sub_total
FROM reseller_sales WHERE country_region_code = 'US'
"""

CITY_MARGIN = f"""
WITH {SALES_CTES} SELECT city, sum(margin) AS total_gross_margin FROM home_sales WHERE is_recent GROUP BY city
"""

INDIVIDUAL_SALES_FACT = INDIVIDUAL_SALES
