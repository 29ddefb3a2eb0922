-- Legs and money over both sides, smoothed mean amount and net inflow.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
s AS (
    SELECT acct,
           coalesce(sum(amt) FILTER (WHERE is_send), 0) AS ts, coalesce(sum(amt) FILTER (WHERE NOT is_send), 0) AS tr,
           count(*) FILTER (WHERE is_send) AS sc, count(*) FILTER (WHERE NOT is_send) AS rc
    FROM legs GROUP BY acct
)
SELECT acct, (sc + rc)::BIGINT AS total_txn_count, (ts + tr)::DOUBLE AS total_txn_amt,
       ((ts + tr) / (sc + rc + 1))::DOUBLE AS avg_txn_amt, (tr - ts)::DOUBLE AS net_flow
FROM s
