-- Sample deviation / (mean + 1) per side; 0 below two amounts or on a zero denominator.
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
           stddev_samp(amt) FILTER (WHERE is_send) AS sd_s, avg(amt) FILTER (WHERE is_send) AS m_s,
           count(amt) FILTER (WHERE is_send) AS n_s,
           stddev_samp(amt) FILTER (WHERE NOT is_send) AS sd_r,
           avg(amt) FILTER (WHERE NOT is_send) AS m_r, count(amt) FILTER (WHERE NOT is_send) AS n_r
    FROM legs GROUP BY acct
)
SELECT acct,
       CASE WHEN n_s >= 2 AND m_s + 1 <> 0 THEN sd_s / (m_s + 1) ELSE 0 END::DOUBLE AS cv_send_amt,
       CASE WHEN n_r >= 2 AND m_r + 1 <> 0 THEN sd_r / (m_r + 1) ELSE 0 END::DOUBLE AS cv_recv_amt
FROM s
