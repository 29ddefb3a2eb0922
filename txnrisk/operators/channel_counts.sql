-- Legs per account, side and non-null channel.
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
SELECT acct, CASE WHEN is_send THEN 'send' ELSE 'recv' END AS direction,
       channel AS channel_type, count(*) AS txn_count
FROM legs WHERE channel IS NOT NULL
GROUP BY 1, 2, 3
