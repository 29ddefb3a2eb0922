-- Distinct alert peers per side.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL)
SELECT acct,
       count(DISTINCT peer) FILTER (WHERE is_send AND peer IN (SELECT acct FROM alert)) AS unique_alert_to,
       count(DISTINCT peer) FILTER (WHERE NOT is_send AND peer IN (SELECT acct FROM alert)) AS unique_alert_from
FROM legs GROUP BY acct
