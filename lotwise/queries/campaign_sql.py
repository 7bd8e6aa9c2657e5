"""DuckDB SQL for the campaign queries. Each product's commands are processed sequentially."""

from lotwise.queries.catalog_sql import CATALOG_CTE
from lotwise.queries.listings_sql import PROPOSALS_CTE


def build_campaign_ctes(
    stored: bool = True, calls_where: str = "true", documented: bool = False
) -> str:
    """Build a WITH clause that defines the ``outcomes``, ``endings``, ``all_bids`` and ``final_auctions`` CTEs.

    The ``live`` column lists a product's Active auctions in descending id order.
    """
    return f"""
WITH RECURSIVE {PROPOSALS_CTE},
old_auctions AS (FROM auctions WHERE {stored}),
old_bids AS (FROM bids WHERE {stored}),
calls AS MATERIALIZED (
    SELECT DISTINCT seq, ts, kind, product_id, customer_id, amount
    FROM commands WHERE kind IN ('add', 'bid', 'cancel', 'close') AND {calls_where}
),
lanes AS MATERIALIZED (
    SELECT product_id, row_number() OVER () AS lane
    FROM (SELECT product_id FROM calls UNION SELECT product_id FROM old_auctions WHERE status = 'Active')
),
queue AS MATERIALIZED (
    SELECT c.*, row_number() OVER (PARTITION BY lane ORDER BY c.ts, c.seq) AS turn,
           c.customer_id IN (SELECT customer_id FROM customer_account) AS known,
           p.eligible, p.date_refusal, cap_price, min_increase, campaign_end,
           struct_pack(id := c.seq, starts := p.start_date,
                       expires := if({documented}, least(p.expire_date, campaign_end), p.expire_date),
                       opening := p.initial_bid_price, high := NULL::DECIMAL(19,4)) AS proposal
    FROM threshold, (
        SELECT c.*, lane FROM calls c JOIN lanes l ON l.product_id IS NOT DISTINCT FROM c.product_id
        WHERE kind <> 'close'
        UNION ALL
        SELECT c.*, lane FROM calls c, lanes WHERE kind = 'close'
    ) c
    LEFT JOIN proposals p ON p.seq = c.seq
    LEFT JOIN catalogue ON catalogue.product_id = c.product_id
),
walk AS (
    SELECT lane, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome, NULL::BIGINT AS met,
           NULL::DECIMAL(19,4) AS final_amount, []::BIGINT[] AS ended,
           coalesce(list(struct_pack(id := auction_id, starts := start_date, expires := expire_date,
                                     opening := initial_bid_price, high := high) ORDER BY auction_id DESC)
                    FILTER (auction_id IS NOT NULL), []) AS live
    FROM lanes l
    LEFT JOIN (FROM old_auctions WHERE status = 'Active') a ON a.product_id IS NOT DISTINCT FROM l.product_id
    LEFT JOIN (SELECT auction_id, max(bid_amount) AS high FROM old_bids GROUP BY ALL) USING (auction_id)
    GROUP BY lane
    UNION ALL
    SELECT lane, turn, seq, verdict, if(kind = 'add' AND verdict = 'ACCEPTED', seq, top.id), paid,
           [a.id FOR a IN live IF verdict = 'ACCEPTED' AND (kind = 'cancel' OR kind = 'close' AND a.expires < ts)],
           CASE WHEN verdict <> 'ACCEPTED' THEN live
                WHEN kind = 'add' THEN [proposal]
                WHEN kind = 'bid' THEN [struct_update(top, high := greatest(top.high, paid))] || live[2:]
                ELSE [a FOR a IN live IF kind = 'close' AND a.expires >= ts] END
    FROM (
        SELECT q.*, w.live, CASE WHEN q.product_id IS NOT NULL THEN w.live[1] END AS top,
               coalesce(top['high'] + min_increase, top['opening']) AS needed,
               CASE WHEN kind = 'close' THEN 'ACCEPTED'
                    WHEN kind = 'cancel' THEN if(top IS NULL, 'NOT_IN_AUCTION', 'ACCEPTED')
                    WHEN kind = 'add' AND NOT eligible THEN 'PRODUCT_UNAVAILABLE'
                    WHEN kind = 'add' AND top IS NOT NULL THEN 'ALREADY_LISTED'
                    WHEN kind = 'add' THEN coalesce(date_refusal, 'ACCEPTED')
                    WHEN known IS NOT TRUE THEN 'UNKNOWN_CUSTOMER'
                    WHEN top IS NULL OR ts > top['expires'] OR ts > campaign_end THEN 'AUCTION_UNAVAILABLE'
                    WHEN ts < top['starts'] THEN 'TOO_EARLY'
                    WHEN amount < needed THEN 'BID_TOO_LOW'
                    WHEN amount IS NOT NULL AND top['high'] IS NULL AND NOT {documented} THEN 'FIRST_BID_IGNORED'
                    WHEN coalesce(amount, needed) > cap_price THEN 'BID_ABOVE_CAP'
                    ELSE 'ACCEPTED' END AS verdict,
               CASE WHEN verdict <> 'ACCEPTED' THEN NULL
                    WHEN kind = 'add' THEN proposal.opening
                    WHEN kind = 'bid' THEN coalesce(amount, needed) END::DECIMAL(19,4) AS paid
        FROM walk w JOIN queue q ON q.lane = w.lane AND q.turn = w.turn + 1
    )
),
steps AS MATERIALIZED (SELECT * EXCLUDE (live) FROM walk),
outcomes AS MATERIALIZED (
    SELECT c.*, outcome, met, if(final_amount IS NULL, NULL, met) AS auction_id, final_amount
    FROM calls c JOIN steps USING (seq) WHERE kind <> 'close'
    UNION ALL
    SELECT *, 'ACCEPTED', NULL, NULL, NULL FROM calls WHERE kind = 'close'
),
endings AS (
    SELECT unnest(ended) AS auction_id, seq, ts, if(kind = 'close', 'Closed', 'Cancelled') AS status
    FROM steps JOIN calls USING (seq)
),
all_bids AS (
    SELECT *, false AS is_new FROM old_bids
    UNION ALL
    SELECT seq, customer_id, auction_id, final_amount, ts, true
    FROM outcomes WHERE kind = 'bid' AND outcome = 'ACCEPTED'
),
all_auctions AS (
    FROM old_auctions
    UNION ALL
    SELECT seq, product_id, proposal.starts, proposal.expires, NULL, proposal.opening, 'Active', NULL
    FROM queue WHERE seq IN (SELECT seq FROM outcomes WHERE kind = 'add' AND outcome = 'ACCEPTED')
),
final_auctions AS (
    SELECT auction_id, product_id, start_date, expire_date, coalesce(e.ts, end_date) AS end_date,
           initial_bid_price, coalesce(e.status, a.status) AS status,
           if(e.status = 'Closed', top_bid, winner_bid) AS winner_bid,
           coalesce(bid_count, 0) AS bid_count, high_bid
    FROM all_auctions a
    LEFT JOIN endings e USING (auction_id)
    LEFT JOIN (
        SELECT auction_id, count(*) AS bid_count, max(bid_amount) AS high_bid,
               first(bid_id ORDER BY bid_amount DESC, bid_id) AS top_bid
        FROM all_bids GROUP BY auction_id
    ) USING (auction_id)
)
"""


SELECT_OUTCOMES = "SELECT seq, kind, outcome, auction_id, final_amount FROM outcomes"

APPLY_COMMANDS = f"{build_campaign_ctes()} {SELECT_OUTCOMES}"

APPLY_COMMANDS_INCREMENTAL = f"{build_campaign_ctes()} SELECT * FROM final_auctions"

REBUILD_BID_LEDGER = f"""
{build_campaign_ctes(stored=False)}
SELECT bid_id, auction_id, product_id, customer_id, bid_amount, bid_date,
       bid_id IS NOT DISTINCT FROM winner_bid AS is_winner
FROM all_bids JOIN final_auctions USING (auction_id)
"""

OUTCOMES_BY_DAY = f"""
{build_campaign_ctes()}
SELECT *, call_count / sum(call_count) OVER (PARTITION BY call_day, kind) AS share
FROM (
    SELECT ts::DATE AS call_day, kind, outcome, count(*) AS call_count,
           count(DISTINCT product_id) AS product_count, count(DISTINCT customer_id) AS customer_count
    FROM outcomes GROUP BY ALL
)
"""

CAMPAIGN_RESULTS = f"""
{build_campaign_ctes()}
SELECT end_date::DATE AS end_day, count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(*) FILTER (status = 'Closed') AS closed, count(bid_id) AS sold,
       coalesce(sum(bid_amount), 0) AS revenue, coalesce(sum(bid_amount - standard_cost), 0) AS margin
FROM final_auctions a
LEFT JOIN all_bids ON bid_id = winner_bid AND status = 'Closed'
LEFT JOIN product USING (product_id)
WHERE a.auction_id IN (SELECT auction_id FROM endings)
GROUP BY ALL
"""

DOCUMENTED_RULES_DIFF = f"""
SELECT seq, c.kind, c.outcome AS coded_outcome, c.final_amount AS coded_amount,
       d.outcome AS documented_outcome, d.final_amount AS documented_amount
FROM ({APPLY_COMMANDS}) c JOIN ({build_campaign_ctes(documented=True)} {SELECT_OUTCOMES}) d USING (seq)
WHERE c.outcome <> d.outcome OR c.final_amount IS DISTINCT FROM d.final_amount
"""

_ON_TIME_PREDICATE = "received_at <= ts + INTERVAL 10 MINUTE"

LATE_CALL_IMPACT = f"""
SELECT seq, c.kind, c.outcome AS complete_outcome, c.final_amount AS complete_amount,
       l.outcome AS live_outcome, l.final_amount AS live_amount
FROM ({APPLY_COMMANDS}) c LEFT JOIN ({build_campaign_ctes(calls_where=_ON_TIME_PREDICATE)} {SELECT_OUTCOMES}) l USING (seq)
WHERE c.outcome IS DISTINCT FROM l.outcome OR c.final_amount IS DISTINCT FROM l.final_amount
"""

BLOCKED_RELISTINGS = f"""
{build_campaign_ctes()}
SELECT a.auction_id, a.product_id, a.expire_date, if(a.status = 'Active', NULL, a.end_date) AS freed_at,
       count(*) AS blocked_requests, min(o.ts) AS first_blocked_at
FROM outcomes o JOIN final_auctions a ON a.auction_id = o.met
WHERE o.outcome = 'ALREADY_LISTED'
  AND o.seq IN (SELECT seq FROM proposals WHERE date_refusal IS NULL)
  AND NOT EXISTS (
      FROM all_auctions running
      LEFT JOIN calls listing ON listing.seq = running.auction_id
      LEFT JOIN endings e ON e.auction_id = running.auction_id
      WHERE running.product_id = o.product_id AND running.status = 'Active' AND running.expire_date >= o.ts
        AND (listing.seq IS NULL OR (listing.ts, listing.seq) < (o.ts, o.seq))
        AND (e.seq IS NULL OR (e.ts, e.seq) > (o.ts, o.seq))
  )
GROUP BY ALL
"""

LOST_FIRST_BIDS = f"""
{build_campaign_ctes()}
SELECT a.auction_id, a.product_id, a.status AS final_status, count(*) AS lost_offers,
       count(DISTINCT o.customer_id) AS customer_count, max(o.amount) AS best_offer
FROM outcomes o
JOIN final_auctions a ON a.auction_id = o.met
LEFT JOIN catalogue p ON p.product_id = a.product_id
WHERE o.outcome = 'FIRST_BID_IGNORED' AND a.bid_count = 0 AND (o.amount > p.cap_price) IS NOT TRUE
GROUP BY ALL
"""

AUCTION_CHANGE_FEED = f"""
{build_campaign_ctes()},
versions AS (
    SELECT auction_id, NULL AS seq, NULL AS ts, status,
           (SELECT max(bid_amount) FROM bids b WHERE b.auction_id = a.auction_id) AS amount
    FROM auctions a
    UNION ALL
    SELECT auction_id, seq, ts, 'Active', if(kind = 'bid', final_amount, NULL)
    FROM outcomes WHERE auction_id IS NOT NULL
    UNION ALL
    SELECT auction_id, seq, ts, status, NULL FROM endings
)
SELECT auction_id, row_number() OVER in_order - 1 AS version, seq, ts AS valid_from,
       lead(ts) OVER in_order AS valid_to, status, max(amount) OVER in_order AS high_bid
FROM versions
WINDOW in_order AS (PARTITION BY auction_id ORDER BY ts NULLS FIRST, seq)
"""

UNMET_DEMAND = f"""
WITH {CATALOG_CTE}
SELECT product_id, count(*) AS attempts, count(DISTINCT customer_id) AS customer_count,
       min(ts) AS first_attempt, max(ts) AS last_attempt, eligible AS listable
FROM (SELECT DISTINCT * FROM commands WHERE kind = 'bid') c
JOIN customer_account USING (customer_id)
JOIN catalogue USING (product_id)
WHERE NOT EXISTS (FROM auctions a WHERE a.product_id = c.product_id AND a.status = 'Active')
  AND NOT EXISTS (FROM commands d WHERE d.product_id = c.product_id AND d.kind = 'add')
GROUP BY ALL
"""
