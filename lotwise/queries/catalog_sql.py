"""DuckDB SQL for the catalog queries, plus the product CTE and subqueries shared with other statements."""

STOCK_ON_HAND = """
SELECT product_id, sum(quantity)::BIGINT AS stock FROM inventory WHERE location_code = 6 GROUP BY product_id
"""

CATALOG_CTE = f"""
catalogue AS (
    SELECT p.*, s.stock,
           p.sell_end_date IS NULL AND p.discontinued_date IS NULL AS on_sale,
           on_sale AND coalesce(s.stock, 0) > 0 AS eligible,
           (p.list_price * CASE WHEN p.make_flag THEN 0.50 ELSE 0.75 END)::DECIMAL(19,4) AS floor_price,
           (p.list_price * t.max_price_ratio::DECIMAL(12,10))::DECIMAL(19,4) AS cap_price
    FROM threshold t, product p LEFT JOIN ({STOCK_ON_HAND}) s USING (product_id)
)"""

PRODUCTS_ON_SALE = (
    "SELECT * FROM product WHERE sell_end_date IS NULL AND discontinued_date IS NULL"
)

ELIGIBLE_PRODUCTS = f"""
SELECT product_id, list_price, make_flag
FROM ({PRODUCTS_ON_SALE}) JOIN ({STOCK_ON_HAND}) USING (product_id)
WHERE stock > 0
"""

UNLISTED_PRODUCTS = """
SELECT p.* FROM product p ANTI JOIN auctions a ON a.product_id = p.product_id AND a.status = 'Active'
"""

PRICE_BOUNDS = (
    f"WITH {CATALOG_CTE} SELECT product_id, floor_price, cap_price FROM catalogue"
)

PRICE_SHEET = f"""
WITH {CATALOG_CTE}
SELECT product_id, floor_price, cap_price,
       (floor_price - standard_cost)::DECIMAL(19,4) AS margin_at_floor,
       floor_price + min_increase <= cap_price AS can_raise
FROM catalogue, threshold
WHERE on_sale
"""

WITH_THRESHOLD = "SELECT * FROM auctions, threshold"
