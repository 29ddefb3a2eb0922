-- Final per-account totals after the whole stream: the same as over the table at rest.
WITH legs AS (
    SELECT from_acct AS acct, TRUE AS is_send, txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, FALSE, txn_amt, txn_date FROM transfers WHERE to_acct IS NOT NULL
)
SELECT acct,
       count(*) FILTER (WHERE is_send) AS send_count,
       count(*) FILTER (WHERE NOT is_send) AS recv_count,
       coalesce(sum(amt) FILTER (WHERE is_send), 0)::DOUBLE AS total_send_amt,
       coalesce(sum(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS total_recv_amt,
       max(day) AS last_day
FROM legs GROUP BY acct
