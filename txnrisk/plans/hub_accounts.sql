-- Accounts holding at least 0.5% of all legs, with their counts, money and counterparts.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, txn_amt AS amt
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, txn_amt
    FROM transfers WHERE to_acct IS NOT NULL
),
per_acct AS (
    SELECT acct, count(*) AS legs,
           count(*) FILTER (WHERE is_send) AS send_count,
           count(*) FILTER (WHERE NOT is_send) AS recv_count,
           coalesce(sum(amt) FILTER (WHERE is_send), 0)::DOUBLE AS total_send_amt,
           coalesce(sum(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS total_recv_amt,
           count(DISTINCT peer) FILTER (WHERE is_send) AS unique_to_accts,
           count(DISTINCT peer) FILTER (WHERE NOT is_send) AS unique_from_accts
    FROM legs GROUP BY acct
)
SELECT acct, legs, legs::DOUBLE / (SELECT count(*) FROM legs)::DOUBLE AS leg_share,
       send_count, recv_count, total_send_amt, total_recv_amt,
       unique_to_accts, unique_from_accts
FROM per_acct
WHERE legs::DOUBLE / (SELECT count(*) FROM legs)::DOUBLE >= 0.005
