"""DuckDB SQL for the settlement queries."""

HIGH_BIDS = "SELECT auction_id, max(bid_amount) AS high_bid, count(*) AS bid_count FROM bids GROUP BY auction_id"

WINNING_BIDS = """
SELECT auction_id, bid_amount AS high_bid, bid_id AS high_bid_id, customer_id AS leader_id,
       count(*) OVER (PARTITION BY auction_id) AS bid_count
FROM bids
QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC, bid_id) = 1
"""

CLOSED_AUCTIONS_CTE = """
closed AS (
    SELECT a.*, b.bid_amount AS price, b.customer_id AS winner_id
    FROM auctions a LEFT JOIN bids b ON b.bid_id = a.winner_bid AND b.auction_id = a.auction_id
    WHERE a.status = 'Closed'
)"""

CANCEL_AUCTIONS = """
WITH requests AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY ts, seq) = 1
                   THEN product_id END AS first_for
    FROM (SELECT DISTINCT seq, ts, product_id FROM commands WHERE kind = 'cancel')
)
SELECT seq, r.product_id, if(auction_id IS NULL, 'NOT_IN_AUCTION', 'ACCEPTED') AS outcome, auction_id,
       if(auction_id IS NULL, NULL, 'Cancelled') AS status, if(auction_id IS NULL, NULL, ts) AS end_date
FROM requests r LEFT JOIN auctions a ON a.product_id = r.first_for AND a.status = 'Active'
"""

CLOSE_EXPIRED = f"""
SELECT auction_id, product_id, start_date, expire_date,
       if(due, TIMESTAMP '2023-11-20', end_date) AS end_date, initial_bid_price,
       if(due, 'Closed', status) AS status, if(due, high_bid_id, winner_bid) AS winner_bid
FROM (SELECT *, status = 'Active' AND expire_date < TIMESTAMP '2023-11-20' AS due FROM auctions)
LEFT JOIN ({WINNING_BIDS}) USING (auction_id)
"""
