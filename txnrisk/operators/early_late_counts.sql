-- Legs on or before the table's mid day, and after it.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day, currency_type AS currency,
           channel_type AS channel, is_self_txn AS self_flag
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date, currency_type,
           channel_type, is_self_txn
    FROM transfers WHERE to_acct IS NOT NULL
)
, b AS (SELECT min(txn_date) + (max(txn_date) - min(txn_date)) / 2.0 AS mid FROM transfers)
SELECT acct,
       count(*) FILTER (WHERE is_send AND day <= mid) AS early_send_count,
       count(*) FILTER (WHERE is_send AND day > mid) AS late_send_count,
       count(*) FILTER (WHERE NOT is_send AND day <= mid) AS early_recv_count,
       count(*) FILTER (WHERE NOT is_send AND day > mid) AS late_recv_count
FROM legs CROSS JOIN b GROUP BY acct
