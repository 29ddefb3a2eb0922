-- Extremes, mean and sample deviation of non-null amounts per side; 0 when missing.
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
       coalesce(max(amt) FILTER (WHERE is_send), 0)::DOUBLE AS max_send_amt,
       coalesce(min(amt) FILTER (WHERE is_send), 0)::DOUBLE AS min_send_amt,
       coalesce(avg(amt) FILTER (WHERE is_send), 0)::DOUBLE AS avg_send_amt,
       coalesce(stddev_samp(amt) FILTER (WHERE is_send), 0)::DOUBLE AS std_send_amt,
       coalesce(max(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS max_recv_amt,
       coalesce(min(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS min_recv_amt,
       coalesce(avg(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS avg_recv_amt,
       coalesce(stddev_samp(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS std_recv_amt
FROM legs GROUP BY acct
