-- Legs per day of the side's span (idle days included); 0 without a dated leg.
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
SELECT acct,
       coalesce(count(*) FILTER (WHERE is_send)::DOUBLE
                / (max(day) FILTER (WHERE is_send) - min(day) FILTER (WHERE is_send) + 1), 0)::DOUBLE
           AS avg_daily_send_freq,
       coalesce(count(*) FILTER (WHERE NOT is_send)::DOUBLE
                / (max(day) FILTER (WHERE NOT is_send) - min(day) FILTER (WHERE NOT is_send) + 1), 0)::DOUBLE
           AS avg_daily_recv_freq
FROM legs GROUP BY acct
