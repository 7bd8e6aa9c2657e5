"""DuckDB SQL for the load, initialization, snapshot and ingestion queries."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from lotwise.sources.schemas import RETAIL_SCHEMAS, STATE_SCHEMAS


def _build_column_profile_sql(schemas: Mapping[str, StructType]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                   count(*) AS row_count, count(*) - count({column}) AS null_count FROM {table}"""
        for table, schema in schemas.items()
        for column in schema.names
    )


_AUCTION_AND_BID_TOTALS = """
SELECT 'auctions' AS table_name, status AS slice, count(*) AS row_count,
       sum(initial_bid_price) AS amount_total, min(auction_id) AS min_id, max(auction_id) AS max_id
FROM auctions GROUP BY ALL
UNION ALL
SELECT 'bids', strftime(bid_date, '%Y-%m-%d'), count(*), sum(bid_amount), min(bid_id), max(bid_id)
FROM bids GROUP BY ALL
"""

LOAD_SOURCES = _build_column_profile_sql(RETAIL_SCHEMAS)

READ_STATE = _build_column_profile_sql(STATE_SCHEMAS)

INIT_STATE = (
    f"{_AUCTION_AND_BID_TOTALS} UNION ALL SELECT 'threshold', 'all', 1, 0.05, 1, 1"
)

SNAPSHOT_STATE = f"""
{_AUCTION_AND_BID_TOTALS}
UNION ALL
SELECT 'threshold', 'all', count(*), sum(min_increase), min(threshold_id), max(threshold_id)
FROM threshold HAVING count(*) > 0
"""

INGEST_COMMANDS = """
SELECT seq, ts::DATE AS call_day,
       CASE WHEN kind NOT IN ('add', 'bid', 'cancel', 'close', 'history') THEN 'UNKNOWN_KIND'
            WHEN kind IN ('add', 'bid', 'cancel') AND product_id IS NULL THEN 'MISSING_PRODUCT'
            WHEN kind IN ('bid', 'history') AND customer_id IS NULL THEN 'MISSING_CUSTOMER'
            WHEN kind = 'history' AND (start_time IS NULL OR end_time IS NULL) THEN 'MISSING_RANGE'
            ELSE 'VALID' END AS verdict,
       count(*) AS copies,
       received_at > ts + INTERVAL 10 MINUTE AS is_late
FROM commands GROUP BY ALL
"""

MIGRATE_AUCTION_STORE = """
WITH RECURSIVE own AS (
    SELECT auction_id, winner_bid,
           CASE WHEN status NOT IN ('Active', 'Closed', 'Cancelled') THEN 'UNKNOWN_STATUS'
                WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
                    THEN 'UNKNOWN_PRODUCT'
                WHEN status = 'Active' AND EXISTS (
                    FROM auctions o
                    WHERE o.product_id = a.product_id AND o.status = 'Active' AND o.auction_id < a.auction_id
                ) THEN 'ALREADY_LISTED' END AS fault
    FROM auctions a
), sound_bids AS (
    FROM bids SEMI JOIN customer_account USING (customer_id) SEMI JOIN auctions USING (auction_id)
), fallen AS (
    SELECT auction_id FROM own
    WHERE fault IS NOT NULL OR winner_bid IS NOT NULL AND winner_bid NOT IN (SELECT bid_id FROM sound_bids)
    UNION
    SELECT own.auction_id FROM fallen JOIN sound_bids USING (auction_id) JOIN own ON winner_bid = bid_id
), loaded AS (
    SELECT auction_id FROM auctions ANTI JOIN fallen USING (auction_id)
)
SELECT 'auctions' AS table_name, auction_id AS row_id,
       coalesce(fault, if(auction_id IN (FROM loaded), 'LOADED', 'WINNER_NOT_LOADED')) AS verdict
FROM own
UNION ALL
SELECT 'bids', bid_id,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_account) THEN 'UNKNOWN_CUSTOMER'
            WHEN auction_id IN (FROM loaded) THEN 'LOADED' ELSE 'AUCTION_NOT_LOADED' END
FROM bids
"""
