"""DuckDB reference query for heavy hitters, the only traffic query with exact results."""

HEAVY_HITTER_PRODUCTS = """
SELECT ts::DATE AS call_day, product_id, count(*) AS requests,
       (sum(count(*)) OVER (PARTITION BY call_day))::BIGINT AS day_requests
FROM commands WHERE kind = 'bid' AND product_id IS NOT NULL
GROUP BY call_day, product_id QUALIFY requests >= 0.005 * day_requests
"""
