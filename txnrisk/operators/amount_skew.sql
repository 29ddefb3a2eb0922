-- Bias-adjusted sample skewness per side; 0 below three amounts or for constant amounts.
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
, s AS (
    SELECT acct,
           skewness(amt) FILTER (WHERE is_send) AS g_s, count(amt) FILTER (WHERE is_send) AS n_s,
           var_pop(amt) FILTER (WHERE is_send) AS v_s,
           skewness(amt) FILTER (WHERE NOT is_send) AS g_r, count(amt) FILTER (WHERE NOT is_send) AS n_r,
           var_pop(amt) FILTER (WHERE NOT is_send) AS v_r
    FROM legs GROUP BY acct
)
SELECT acct,
       CASE WHEN n_s >= 3 AND v_s > 0 THEN g_s ELSE 0 END::DOUBLE AS skew_send_amt,
       CASE WHEN n_r >= 3 AND v_r > 0 THEN g_r ELSE 0 END::DOUBLE AS skew_recv_amt
FROM s
