"""DuckDB SQL for the bidding queries."""

from lotwise.queries.catalog_sql import CATALOG_CTE
from lotwise.queries.settlement_sql import WINNING_BIDS

_BOARD_CTE = f"""
{CATALOG_CTE},
board AS (
    SELECT a.*, coalesce(bid_count, 0) AS bid_count, high_bid, leader_id, cap_price,
           coalesce(high_bid + min_increase, initial_bid_price)::DECIMAL(19,4) AS next_bid
    FROM threshold, auctions a
    LEFT JOIN ({WINNING_BIDS}) USING (auction_id)
    LEFT JOIN catalogue USING (product_id)
    WHERE status = 'Active'
)"""

_REQUESTS_CTE = f"""
{_BOARD_CTE},
requests AS (
    SELECT c.seq, c.ts, c.product_id, c.customer_id, c.amount, a.* EXCLUDE (product_id), min_increase,
           account.customer_id IS NOT NULL AS known_customer,
           CASE WHEN auction_id IS NULL OR ts > a.expire_date OR ts > campaign_end THEN 'AUCTION_UNAVAILABLE'
                WHEN ts < start_date THEN 'TOO_EARLY' END AS window_refusal,
           CASE WHEN known_customer THEN window_refusal ELSE 'UNKNOWN_CUSTOMER' END AS refusal,
           CASE WHEN auction_id IS NULL THEN 'AUCTION_UNAVAILABLE'
                WHEN amount < next_bid THEN 'BID_TOO_LOW'
                WHEN amount IS NOT NULL AND high_bid IS NULL THEN 'FIRST_BID_IGNORED'
                WHEN coalesce(amount, next_bid) > cap_price THEN 'BID_ABOVE_CAP' END AS amount_refusal
    FROM threshold, (SELECT DISTINCT * FROM commands WHERE kind = 'bid') c
    LEFT JOIN customer_account account ON account.customer_id = c.customer_id
    LEFT JOIN (FROM board QUALIFY auction_id = max(auction_id) OVER (PARTITION BY product_id)) a
        ON a.product_id = c.product_id
)"""

AUCTION_BOARD = f"""
WITH {_BOARD_CTE}
SELECT auction_id, product_id, bid_count, high_bid, leader_id, next_bid, cap_price,
       coalesce(next_bid > cap_price, false) AS at_limit
FROM board
"""

NEXT_BID_AMOUNT = f"WITH {_BOARD_CTE} SELECT auction_id, next_bid FROM board"

CHANGE_SETTINGS = f"""
WITH {_BOARD_CTE}
SELECT auction_id,
       coalesce(high_bid + 1, initial_bid_price)::DECIMAL(19,4) AS new_next_bid,
       (list_price * 0.8)::DECIMAL(19,4) AS new_cap,
       next_bid <= cap_price AS biddable_before,
       new_next_bid <= new_cap AS biddable_after
FROM board JOIN product USING (product_id)
"""

CHECK_BIDDERS = (
    f"WITH {_REQUESTS_CTE} SELECT seq, customer_id, known_customer FROM requests"
)

RESOLVE_ACTIVE_AUCTION = f"""
WITH {_REQUESTS_CTE}
SELECT seq, ts, product_id, customer_id, amount, auction_id, start_date, expire_date, initial_bid_price
FROM requests
"""

CHECK_BID_WINDOW = (
    f"WITH {_REQUESTS_CTE} SELECT seq, auction_id, window_refusal FROM requests"
)

CHECK_BID_AMOUNT = (
    f"WITH {_REQUESTS_CTE} SELECT seq, auction_id, amount_refusal FROM requests"
)

PRESCREEN_BIDS = f"""
WITH {_REQUESTS_CTE}
SELECT seq, auction_id, next_bid AS least_amount, coalesce(refusal, amount_refusal, 'ACCEPTED') AS outcome
FROM requests
"""

PLACE_BIDS = f"""
WITH RECURSIVE {_REQUESTS_CTE},
queue AS MATERIALIZED (
    SELECT auction_id, seq, amount, initial_bid_price, cap_price, min_increase,
           row_number() OVER (PARTITION BY auction_id ORDER BY ts, seq) AS turn
    FROM requests WHERE refusal IS NULL
),
walk AS (
    SELECT auction_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome,
           NULL::DECIMAL(19,4) AS paid, high_bid AS high
    FROM board
    UNION ALL
    SELECT auction_id, turn, seq, verdict, taken, greatest(high, taken)
    FROM (
        SELECT q.*, w.high,
               coalesce(w.high + min_increase, initial_bid_price) AS needed,
               CASE WHEN amount < needed THEN 'BID_TOO_LOW'
                    WHEN amount IS NOT NULL AND w.high IS NULL THEN 'FIRST_BID_IGNORED'
                    WHEN coalesce(amount, needed) > cap_price THEN 'BID_ABOVE_CAP'
                    ELSE 'ACCEPTED' END AS verdict,
               CASE WHEN verdict = 'ACCEPTED' THEN coalesce(amount, needed) END AS taken
        FROM walk w JOIN queue q ON q.auction_id = w.auction_id AND q.turn = w.turn + 1
    )
)
SELECT seq, product_id, customer_id, coalesce(refusal, outcome) AS outcome,
       CASE WHEN paid IS NOT NULL THEN r.auction_id END AS auction_id, paid AS bid_amount
FROM requests r LEFT JOIN walk USING (seq)
"""

APPEND_BIDS = f"""
SELECT * FROM bids
UNION ALL
SELECT seq, customer_id, auction_id, bid_amount, ts
FROM ({PLACE_BIDS}) JOIN (SELECT DISTINCT seq, ts FROM commands) USING (seq)
WHERE outcome = 'ACCEPTED'
"""
