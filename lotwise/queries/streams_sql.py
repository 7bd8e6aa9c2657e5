"""DuckDB reference queries for the final output of each streaming job."""

from lotwise.queries.campaign_sql import SELECT_OUTCOMES, build_campaign_ctes
from lotwise.queries.settlement_sql import WINNING_BIDS
from lotwise.queries.siting_sql import SALES_CTES

_IN_TIME = "received_at <= ts + INTERVAL 10 MINUTE"
_TIMELY_VIEW = f"timely AS (SELECT DISTINCT * FROM commands WHERE {_IN_TIME})"

STREAM_COMMANDS = (
    f"{build_campaign_ctes(stored=False, calls_where=_IN_TIME)} {SELECT_OUTCOMES}"
)

STREAM_AUCTION_TABLE = f"""
{build_campaign_ctes(calls_where=_IN_TIME)} SELECT * EXCLUDE (bid_count, high_bid) FROM final_auctions
"""

STREAM_HIGH_BIDS = f"""
SELECT auction_id, product_id, bid_count, last_bid_date, high_bid, high_bid_id, leader_id
FROM auctions JOIN ({WINNING_BIDS}) USING (auction_id)
JOIN (SELECT auction_id, max(bid_date) AS last_bid_date FROM bids GROUP BY ALL) USING (auction_id)
WHERE status = 'Active'
"""

STREAM_CITY_MARGIN = f"""
WITH {SALES_CTES}
SELECT city, year(order_date)::INT AS order_year, count(*) AS line_count, sum(margin) AS margin
FROM home_sales WHERE city IS NOT NULL GROUP BY ALL
"""

STREAM_BID_TRAFFIC = f"""
WITH {_TIMELY_VIEW}
SELECT date_trunc('hour', ts) AS hour_start, category, count(*) AS requests,
       count(*) FILTER (amount IS NULL) AS automatic_requests, max(amount) AS max_amount
FROM timely LEFT JOIN product USING (product_id) WHERE kind = 'bid' GROUP BY ALL
"""

STREAM_BID_BURSTS = f"""
WITH {_TIMELY_VIEW}
SELECT customer_id, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS requests,
       count(*) FILTER (amount IS NULL) AS automatic_requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM timely, (VALUES (0), (1)) windows(back)
WHERE kind = 'bid' AND customer_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
"""

STREAM_BIDDER_SESSIONS = f"""
WITH {_TIMELY_VIEW},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS is_new
    FROM timely WHERE kind IN ('bid', 'history') AND customer_id IS NOT NULL
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (kind = 'bid') AS bid_requests, count(*) FILTER (kind = 'history') AS history_requests,
       count(DISTINCT product_id) FILTER (kind = 'bid') AS product_count
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY ts, seq) AS visit FROM gaps)
GROUP BY customer_id, visit
"""

STREAM_LISTING_RESPONSE = f"""
WITH {_TIMELY_VIEW}
SELECT a.seq, a.product_id, a.ts AS listed_at, count(b.seq) AS bid_requests, min(b.ts) AS first_bid_at
FROM timely a
LEFT JOIN (FROM timely WHERE kind = 'bid') b
    ON b.product_id = a.product_id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 6 HOUR
WHERE a.kind = 'add' AND a.product_id IS NOT NULL GROUP BY ALL
"""
