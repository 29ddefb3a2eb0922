-- Distinct non-null channel codes per side, as exact text.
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
       count(DISTINCT channel) FILTER (WHERE is_send) AS channel_diversity_send,
       count(DISTINCT channel) FILTER (WHERE NOT is_send) AS channel_diversity_recv
FROM legs GROUP BY acct
