-- Money and counts sent relative to received (denominators plus one; 0 if still 0).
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
SELECT acct,
       CASE WHEN tr + 1 = 0 THEN 0 ELSE ts / (tr + 1) END::DOUBLE AS send_recv_ratio,
       CASE WHEN ts + 1 = 0 THEN 0 ELSE tr / (ts + 1) END::DOUBLE AS recv_send_ratio,
       (sc::DOUBLE / (rc + 1))::DOUBLE AS send_recv_count_ratio
FROM s
