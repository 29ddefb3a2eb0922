-- Alert legs per distinct alert peer, and smoothed mean alert amount.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
s AS (
    SELECT acct,
           count(*) FILTER (WHERE peer IN (SELECT acct FROM alert)) AS al,
           count(DISTINCT peer) FILTER (WHERE is_send AND peer IN (SELECT acct FROM alert)) AS ut,
           count(DISTINCT peer) FILTER (WHERE NOT is_send AND peer IN (SELECT acct FROM alert)) AS uf,
           coalesce(sum(amt) FILTER (WHERE peer IN (SELECT acct FROM alert)), 0) AS aamt
    FROM legs GROUP BY acct
)
SELECT acct,
       (al::DOUBLE / (ut + uf + 1))::DOUBLE AS alert_concentration,
       (aamt / (al + 1))::DOUBLE AS alert_avg_amt
FROM s
