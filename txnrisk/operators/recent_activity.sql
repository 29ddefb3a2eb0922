-- Legs after the table's last day minus 30 (strict): count and total.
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
, b AS (SELECT max(txn_date) AS hi FROM transfers)
SELECT acct,
       count(*) FILTER (WHERE is_send AND day > hi - 30) AS recent_send_count,
       count(*) FILTER (WHERE NOT is_send AND day > hi - 30) AS recent_recv_count,
       coalesce(sum(amt) FILTER (WHERE is_send AND day > hi - 30), 0)::DOUBLE AS recent_send_amt,
       coalesce(sum(amt) FILTER (WHERE NOT is_send AND day > hi - 30), 0)::DOUBLE AS recent_recv_amt
FROM legs CROSS JOIN b GROUP BY acct
