"""DuckDB SQL for the history queries."""

from lotwise.queries.campaign_sql import build_campaign_ctes

_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM commands WHERE kind = 'history')"

CUSTOMERS_WITHOUT_BIDS = f"""
WITH {_REQUESTS_CTE} SELECT seq, customer_id FROM requests ANTI JOIN bids USING (customer_id)
"""

_SELECT_HISTORY_OUTCOMES = """
SELECT r.seq, r.customer_id,
       CASE WHEN bid_id IS NOT NULL THEN 'LISTED'
            WHEN r.seq IN (SELECT seq FROM visible) THEN 'EMPTY'
            ELSE 'NEVER_BID' END AS outcome,
       bid_id, auction_id, v.product_id, bid_amount, bid_date
FROM requests r LEFT JOIN (FROM visible WHERE wanted) v ON v.seq = r.seq
"""

BID_HISTORY = f"""
WITH {_REQUESTS_CTE},
visible AS (
    SELECT r.seq, b.*, a.product_id,
           bid_date BETWEEN start_time AND end_time AND a.auction_id IS NOT NULL
           AND (active IS NOT TRUE OR a.status = 'Active') AS wanted
    FROM requests r
    JOIN bids b ON b.customer_id = r.customer_id
    LEFT JOIN auctions a ON a.auction_id = b.auction_id
)
{_SELECT_HISTORY_OUTCOMES}
"""

BID_HISTORY_AS_OF = f"""
{build_campaign_ctes()}, {_REQUESTS_CTE},
visible AS (
    SELECT r.seq, b.*, a.product_id,
           a.status = 'Active' AND (e.seq IS NULL OR (r.ts, r.seq) < (e.ts, e.seq)) AS still_active,
           bid_date BETWEEN start_time AND end_time AND a.auction_id IS NOT NULL
           AND (active IS NOT TRUE OR still_active) AS wanted
    FROM requests r
    JOIN all_bids b ON b.customer_id = r.customer_id
    LEFT JOIN all_auctions a ON a.auction_id = b.auction_id
    LEFT JOIN endings e ON e.auction_id = b.auction_id
    WHERE NOT is_new OR (bid_date, bid_id) < (r.ts, r.seq)
)
{_SELECT_HISTORY_OUTCOMES}
"""
