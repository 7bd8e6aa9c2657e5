"""DuckDB SQL for the bidder queries."""

from lotwise.queries.settlement_sql import WINNING_BIDS
from lotwise.queries.siting_sql import SALES_CTES

OUTBID_NOTICES = """
WITH records AS (
    FROM bids
    QUALIFY (bid_amount <= max(bid_amount) OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
),
takeovers AS (
    SELECT *, lag(customer_id) OVER in_order AS outbid_customer_id, lag(bid_amount) OVER in_order AS old_amount
    FROM records WINDOW in_order AS (PARTITION BY auction_id ORDER BY bid_date, bid_id)
    QUALIFY outbid_customer_id IS DISTINCT FROM customer_id
)
SELECT bid_id, auction_id, customer_id AS new_leader_id, bid_amount AS new_amount, bid_date AS outbid_at,
       outbid_customer_id, old_amount,
       lag(bid_date) OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id) AS led_since
FROM takeovers QUALIFY led_since IS NOT NULL
"""

DAILY_HIGH_BIDS = """
WITH calendar AS (
    SELECT auction_id,
           unnest(generate_series(min(bid_date)::DATE, max(bid_date)::DATE, INTERVAL 1 DAY))::DATE AS bid_day
    FROM bids GROUP BY auction_id
)
SELECT auction_id, bid_day, count(*) FILTER (bid_date::DATE = bid_day) AS bid_count,
       max(bid_amount) AS high_bid, first(customer_id ORDER BY bid_amount DESC, bid_id) AS leader_id
FROM calendar JOIN bids USING (auction_id) WHERE bid_date::DATE <= bid_day GROUP BY auction_id, bid_day
"""

CUSTOMER_STATEMENTS = f"""
SELECT customer_id, count(DISTINCT auction_id) AS auctions_joined,
       count(*) FILTER (won) AS auctions_won, coalesce(sum(bid_amount) FILTER (won), 0) AS amount_due,
       count(*) FILTER (leads) AS auctions_leading, coalesce(sum(bid_amount) FILTER (leads), 0) AS amount_at_stake,
       count(DISTINCT auction_id) FILTER (status = 'Cancelled') AS auctions_cancelled
FROM (
    SELECT *, status = 'Closed' AND bid_id = winner_bid AS won, status = 'Active' AND bid_id = high_bid_id AS leads
    FROM bids JOIN auctions USING (auction_id) JOIN ({WINNING_BIDS}) USING (auction_id)
)
GROUP BY customer_id
"""

WINNER_INVOICES = """
SELECT a.auction_id, a.product_id, b.customer_id, a.end_date AS sold_at, b.bid_amount AS amount_due,
       address_id, address_line, postal_code, city
FROM auctions a
JOIN bids b ON b.bid_id = a.winner_bid AND b.auction_id = a.auction_id
LEFT JOIN customer_account c ON c.customer_id = b.customer_id
LEFT JOIN (
    SELECT *, CASE address_type WHEN 'invoice' THEN 1 WHEN 'office' THEN 2 WHEN 'home' THEN 3
                                WHEN 'delivery' THEN 4 END AS preference
    FROM entity_address JOIN address USING (address_id)
) ON business_entity_id = coalesce(c.store_id, c.person_id) AND preference IS NOT NULL
WHERE a.status = 'Closed'
QUALIFY row_number() OVER (PARTITION BY a.auction_id ORDER BY preference, address_id) = 1
"""

LAST_MINUTE_BIDDING = """
SELECT customer_id, count(*) AS entries, count(*) FILTER (late) AS late_entries,
       count(*) FILTER (late AND won) AS late_wins, count(*) FILTER (NOT late AND won) AS other_wins
FROM (
    SELECT customer_id, bool_or(bid_id = winner_bid) AS won,
           min(bid_date) BETWEEN expire_date - INTERVAL 5 MINUTE AND expire_date AS late
    FROM bids JOIN auctions USING (auction_id)
    WHERE status = 'Closed' GROUP BY customer_id, auction_id, expire_date
)
GROUP BY customer_id HAVING late_entries > 0
"""

BIDDER_RETENTION = """
WITH weeks AS (
    SELECT customer_id, date_trunc('week', bid_date)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM bids
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT customer_id) AS bidders,
       cohort_size, bidders / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

BUYERS_WITHOUT_BIDS = f"""
WITH {SALES_CTES}
SELECT customer_id, person_id IS NOT NULL AS is_individual, count(*) AS order_count, sum(sub_total) AS spend,
       max(order_date) AS last_order
FROM orders JOIN customer_account USING (customer_id) ANTI JOIN bids USING (customer_id)
WHERE is_recent AND status IN (1, 2, 5) GROUP BY ALL
"""

BIDDER_DEMAND_BY_CITY = f"""
WITH {SALES_CTES},
homes AS (SELECT DISTINCT business_entity_id, city FROM links WHERE country_region_code = 'US' AND city IS NOT NULL)
SELECT city, count(DISTINCT customer_id) AS bidders, count(*) AS bid_count,
       count(*) FILTER (status = 'Closed' AND bid_id = winner_bid) AS win_count,
       coalesce(sum(bid_amount) FILTER (status = 'Closed' AND bid_id = winner_bid), 0) AS won_amount
FROM bids JOIN auctions USING (auction_id) JOIN customer_account USING (customer_id)
JOIN homes ON business_entity_id = person_id
GROUP BY city
"""

# Connected components: propagate the minimum customer id from ``seeds`` along the edges in ``ties`` until convergence.
_LABELS_CTE = """
labels(node, label) USING KEY (node) AS (
    FROM seeds
    UNION ALL
    SELECT t.b, min(l.label)
    FROM labels l JOIN ties t ON t.a = l.node LEFT JOIN recurring.labels known ON known.node = t.b
    WHERE known.label IS NULL OR l.label < known.label
    GROUP BY t.b
)"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE
one_way AS (
    SELECT 'account ' || customer_id AS a, 'entity ' || unnest([person_id, store_id]) AS b FROM customer_account
    UNION
    SELECT 'entity ' || business_entity_id, 'address ' || address_id FROM entity_address
),
ties AS MATERIALIZED (FROM (SELECT a, b FROM one_way UNION ALL SELECT b, a FROM one_way) WHERE a <> b),
seeds AS (SELECT 'account ' || customer_id AS node, customer_id FROM customer_account),
{_LABELS_CTE}
SELECT customer_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM seeds JOIN labels USING (node)
"""

BIDDER_RINGS = f"""
WITH RECURSIVE
follows AS (
    SELECT auction_id, customer_id AS a,
           lag(customer_id) OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id) AS b
    FROM bids
),
entered AS (SELECT customer_id, count(DISTINCT auction_id) AS n FROM bids GROUP BY ALL),
ties AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT auction_id, a, b FROM follows UNION SELECT auction_id, b, a FROM follows)
    JOIN entered x ON x.customer_id = a JOIN entered y ON y.customer_id = b
    WHERE a <> b GROUP BY a, b, x.n, y.n HAVING count(*) >= 3 AND 5 * count(*) >= greatest(x.n, y.n)
),
seeds AS (SELECT DISTINCT a AS node, a AS label FROM ties),
{_LABELS_CTE}
SELECT node AS customer_id, label AS ring_id, count(*) OVER (PARTITION BY label) AS ring_size,
       (SELECT count(*) FROM ties WHERE a = node) AS partners
FROM labels
"""

_PAGE_RANK_STEP_CTES = ",".join(f"""
step_{step + 1} AS MATERIALIZED (
    SELECT customer_id, (0.15 + 0.85 * spread) / n + 0.85 * coalesce(received, 0) AS strength, losses, beaten, n
    FROM (SELECT coalesce(sum(strength), 0) AS spread FROM step_{step} WHERE losses = 0), step_{step}
    LEFT JOIN (
        SELECT leader_id AS customer_id, sum(strength / losses) AS received
        FROM defeats JOIN step_{step} USING (customer_id) GROUP BY leader_id
    ) USING (customer_id)
)""" for step in range(10))

BIDDER_STRENGTH = f"""
WITH entries AS (
    SELECT DISTINCT auction_id, customer_id, leader_id
    FROM bids JOIN auctions USING (auction_id) JOIN ({WINNING_BIDS}) USING (auction_id) WHERE status = 'Closed'
),
defeats AS MATERIALIZED (FROM entries WHERE customer_id <> leader_id),
step_0 AS MATERIALIZED (
    SELECT customer_id, count(*) OVER () AS n, 1 / n AS strength,
           (SELECT count(*) FROM defeats d WHERE d.customer_id = e.customer_id) AS losses,
           (SELECT count(*) FROM defeats d WHERE d.leader_id = e.customer_id) AS beaten
    FROM (SELECT DISTINCT customer_id FROM entries) e
),
{_PAGE_RANK_STEP_CTES}
SELECT customer_id, strength, losses, beaten FROM step_10
"""
