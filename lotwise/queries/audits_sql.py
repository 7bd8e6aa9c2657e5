"""DuckDB SQL for the data quality audits."""

from lotwise.queries.catalog_sql import CATALOG_CTE
from lotwise.queries.settlement_sql import WINNING_BIDS
from lotwise.sources.schemas import STATE_SCHEMAS

_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT '{table}', {schema.names[0]}, 'NULL_{field.name.upper()}' FROM {table} WHERE {field.name} IS NULL"
    for table, schema in STATE_SCHEMAS.items()
    for field in schema
    if not field.nullable
)

ROW_VIOLATIONS = f"""
SELECT 'auctions' AS table_name, auction_id AS row_id, 'UNKNOWN_STATUS' AS rule
FROM auctions WHERE status NOT IN ('Active', 'Closed', 'Cancelled')
UNION ALL
SELECT 'auctions', auction_id, 'EXPIRY_PRICE_UNPAIRED'
FROM auctions WHERE (expire_date IS NULL) <> (initial_bid_price IS NULL)
UNION ALL
SELECT 'auctions', auction_id, 'EXPIRY_BEFORE_START' FROM auctions WHERE expire_date < start_date
UNION ALL
SELECT 'auctions', auction_id, 'END_DATE_MISMATCH'
FROM auctions WHERE if(end_date IS NULL, status IN ('Closed', 'Cancelled'), status = 'Active')
UNION ALL
SELECT 'auctions', auction_id, 'WINNER_NOT_CLOSED'
FROM auctions WHERE winner_bid IS NOT NULL AND status <> 'Closed'
UNION ALL
SELECT 'threshold', threshold_id, 'RATIO_OUT_OF_RANGE'
FROM threshold WHERE max_price_ratio <= 0 OR max_price_ratio > 1
UNION ALL {_NULL_CHECKS}
"""

ORPHAN_ROWS = """
FROM (
    SELECT 'AUCTION_PRODUCT' AS rule, auction_id AS row_id, product_id AS missing_id
    FROM auctions ANTI JOIN product USING (product_id)
    UNION ALL
    SELECT 'AUCTION_WINNER', auction_id, winner_bid FROM auctions ANTI JOIN bids ON bid_id = winner_bid
    UNION ALL
    SELECT 'BID_AUCTION', bid_id, auction_id FROM bids ANTI JOIN auctions USING (auction_id)
    UNION ALL
    SELECT 'BID_CUSTOMER', bid_id, customer_id FROM bids ANTI JOIN customer_account USING (customer_id)
) WHERE missing_id IS NOT NULL
"""

DUPLICATE_KEYS = """
SELECT rule, key_value, count(*) AS row_count
FROM (
    SELECT 'AUCTION_ID' AS rule, auction_id AS key_value FROM auctions
    UNION ALL SELECT 'BID_ID', bid_id FROM bids
    UNION ALL SELECT 'COMMAND_SEQ', seq FROM commands
    UNION ALL SELECT 'ACTIVE_PRODUCT', product_id FROM auctions WHERE status = 'Active'
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

REPEATED_BIDS = """
SELECT auction_id, customer_id, bid_amount, count(*) AS copies, min(bid_id) AS lowest_bid_id,
       min(bid_date) AS first_at, max(bid_date) AS last_at
FROM bids GROUP BY ALL HAVING copies > 1
"""

ORDER_TOTAL_AUDIT = """
SELECT sales_order_id, customer_id, sub_total, count(order_detail_id) AS line_count,
       coalesce(sum(order_qty * unit_price * (1 - unit_price_discount)), 0)::DECIMAL(38,4) AS line_total,
       sub_total - line_total AS difference
FROM order_header LEFT JOIN order_detail USING (sales_order_id)
GROUP BY sales_order_id, customer_id, sub_total HAVING abs(difference) > 0.01
"""

BID_RULE_AUDIT = f"""
WITH {CATALOG_CTE},
in_order AS (
    SELECT *, max(bid_amount) OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_high
    FROM bids
)
FROM (
    SELECT bid_id,
           unnest([if(bid_amount < initial_bid_price, 'BELOW_OPENING', NULL),
                   if(bid_amount < prior_high + min_increase, 'BELOW_INCREMENT', NULL),
                   if(bid_amount > cap_price, 'ABOVE_CAP', NULL),
                   if(bid_date < start_date, 'BEFORE_START', NULL),
                   if(bid_date > expire_date OR bid_date > end_date, 'AFTER_END', NULL)]) AS rule,
           auction_id, bid_amount, prior_high
    FROM threshold, in_order JOIN auctions USING (auction_id) LEFT JOIN catalogue USING (product_id)
) WHERE rule IS NOT NULL
"""

WINNER_AUDIT = f"""
SELECT a.auction_id,
       CASE WHEN winner_bid IS NULL AND high_bid IS NOT NULL THEN 'NO_WINNER'
            WHEN winner_bid IS NOT NULL AND b.bid_id IS NULL THEN 'UNKNOWN_BID'
            WHEN b.auction_id <> a.auction_id THEN 'FOREIGN_BID'
            WHEN b.bid_amount < high_bid THEN 'NOT_HIGHEST' END AS problem,
       winner_bid, high_bid_id AS expected_bid,
       if(problem = 'NOT_HIGHEST', high_bid - b.bid_amount, NULL)::DECIMAL(19,4) AS shortfall
FROM auctions a
LEFT JOIN ({WINNING_BIDS}) w ON w.auction_id = a.auction_id
LEFT JOIN bids b ON b.bid_id = a.winner_bid
WHERE status = 'Closed' AND problem IS NOT NULL
"""

OVERLAPPING_AUCTIONS = """
WITH spans AS (
    SELECT auction_id, product_id, start_date,
           coalesce(end_date, if(status = 'Active', TIMESTAMP 'infinity', expire_date)) AS stop
    FROM auctions
)
SELECT a.auction_id AS first_auction_id, b.auction_id AS second_auction_id, a.product_id,
       greatest(a.start_date, b.start_date) AS overlap_start,
       nullif(least(a.stop, b.stop), TIMESTAMP 'infinity') AS overlap_end
FROM spans a JOIN spans b ON a.product_id = b.product_id AND a.auction_id < b.auction_id
WHERE overlap_start < least(a.stop, b.stop)
"""
