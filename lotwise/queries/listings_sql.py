"""DuckDB SQL for the listing queries."""

from lotwise.queries.catalog_sql import CATALOG_CTE

PROPOSALS_CTE = f"""
{CATALOG_CTE},
proposals AS (
    SELECT c.seq, c.ts, c.product_id, c.amount, coalesce(p.eligible, false) AS eligible,
           CASE WHEN c.ts > campaign_end THEN 'CAMPAIGN_OVER'
                WHEN c.expire_date < campaign_start THEN 'EXPIRY_BEFORE_CAMPAIGN'
                WHEN c.expire_date < c.ts THEN 'EXPIRY_IN_PAST' END AS date_refusal,
           greatest(c.ts, campaign_start) AS start_date,
           coalesce(c.expire_date, start_date + INTERVAL 7 DAY) AS expire_date,
           CASE WHEN c.amount IS NULL OR p.product_id IS NULL THEN floor_price
                WHEN greatest(c.amount, floor_price) > cap_price THEN cap_price - min_increase
                ELSE greatest(c.amount, floor_price) END::DECIMAL(19,4) AS initial_bid_price
    FROM threshold, (SELECT DISTINCT * FROM commands WHERE kind = 'add') c
    LEFT JOIN catalogue p ON p.product_id = c.product_id
)"""

LISTING_WINDOW = f"WITH {PROPOSALS_CTE} SELECT seq, product_id, start_date, expire_date FROM proposals"

CHECK_LISTING_DATES = (
    f"WITH {PROPOSALS_CTE} SELECT seq, product_id, date_refusal FROM proposals"
)

OPENING_PRICE = f"WITH {PROPOSALS_CTE} SELECT seq, product_id, amount, initial_bid_price FROM proposals"

ADD_LISTINGS = f"""
WITH {PROPOSALS_CTE},
judged AS (
    SELECT seq, product_id,
           CASE WHEN NOT eligible THEN 'PRODUCT_UNAVAILABLE'
                WHEN product_id IN (SELECT product_id FROM auctions WHERE status = 'Active')
                     OR bool_or(date_refusal IS NULL) OVER earlier THEN 'ALREADY_LISTED'
                ELSE coalesce(date_refusal, 'ACCEPTED') END AS outcome
    FROM proposals
    WINDOW earlier AS (PARTITION BY product_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT j.*, p.seq AS auction_id, p.start_date, p.expire_date, p.initial_bid_price
FROM judged j LEFT JOIN proposals p ON p.seq = CASE WHEN j.outcome = 'ACCEPTED' THEN j.seq END
"""

APPEND_AUCTIONS = f"""
SELECT * FROM auctions
UNION ALL
SELECT auction_id, product_id, start_date, expire_date, NULL, initial_bid_price, 'Active', NULL
FROM ({ADD_LISTINGS}) WHERE outcome = 'ACCEPTED'
"""

LIST_CLEARANCE_STOCK = f"""
WITH {CATALOG_CTE}
SELECT product_id,
       (SELECT least(min(auction_id), 0) FROM auctions) - row_number() OVER (ORDER BY product_id) AS auction_id,
       stock, campaign_start AS start_date, campaign_start + INTERVAL 7 DAY AS expire_date,
       floor_price AS initial_bid_price
FROM catalogue p, threshold
WHERE eligible AND NOT EXISTS (FROM auctions a WHERE a.product_id = p.product_id AND a.status = 'Active')
"""
