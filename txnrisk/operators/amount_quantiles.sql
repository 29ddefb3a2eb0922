-- Quartiles interpolated at p (n - 1) of the sorted non-null amounts per side.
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
       coalesce(quantile_cont(amt, 0.5) FILTER (WHERE is_send), 0)::DOUBLE AS median_send_amt,
       coalesce(quantile_cont(amt, 0.25) FILTER (WHERE is_send), 0)::DOUBLE AS q25_send_amt,
       coalesce(quantile_cont(amt, 0.75) FILTER (WHERE is_send), 0)::DOUBLE AS q75_send_amt,
       coalesce(quantile_cont(amt, 0.5) FILTER (WHERE NOT is_send), 0)::DOUBLE AS median_recv_amt,
       coalesce(quantile_cont(amt, 0.25) FILTER (WHERE NOT is_send), 0)::DOUBLE AS q25_recv_amt,
       coalesce(quantile_cont(amt, 0.75) FILTER (WHERE NOT is_send), 0)::DOUBLE AS q75_recv_amt
FROM legs GROUP BY acct
