-- Top 20 accounts by share of money moved with alert accounts, ties by account.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
s AS (
    SELECT acct,
           coalesce(sum(amt) FILTER (WHERE is_send), 0)::DOUBLE AS total_send_amt,
           coalesce(sum(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS total_recv_amt,
           coalesce(sum(amt) FILTER (WHERE is_send AND peer IN (SELECT acct FROM alert)), 0)::DOUBLE AS alert_send_amt,
           coalesce(sum(amt) FILTER (WHERE NOT is_send AND peer IN (SELECT acct FROM alert)), 0)::DOUBLE AS alert_recv_amt
    FROM legs GROUP BY acct
)
SELECT *, CASE WHEN total_send_amt + total_recv_amt + 1 = 0 THEN 0
               ELSE (alert_send_amt + alert_recv_amt) / (total_send_amt + total_recv_amt + 1) END::DOUBLE
           AS alert_amt_ratio
FROM s ORDER BY alert_amt_ratio DESC, acct ASC LIMIT 20
