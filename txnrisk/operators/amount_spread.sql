-- Interquartile range and full range of amounts per side; 0 without amounts.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
)
SELECT acct,
       coalesce(quantile_cont(amt, 0.75) FILTER (WHERE is_send) - quantile_cont(amt, 0.25) FILTER (WHERE is_send), 0)::DOUBLE AS iqr_send,
       coalesce(quantile_cont(amt, 0.75) FILTER (WHERE NOT is_send) - quantile_cont(amt, 0.25) FILTER (WHERE NOT is_send), 0)::DOUBLE AS iqr_recv,
       coalesce(max(amt) FILTER (WHERE is_send) - min(amt) FILTER (WHERE is_send), 0)::DOUBLE AS range_send,
       coalesce(max(amt) FILTER (WHERE NOT is_send) - min(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS range_recv
FROM legs GROUP BY acct
