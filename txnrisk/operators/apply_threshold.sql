-- Share of a target's legs with alert peers, cut at 0.3 (a tie is positive).
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
s AS (
    SELECT acct,
           count(*) FILTER (WHERE peer IN (SELECT acct FROM alert_accounts WHERE acct IS NOT NULL))::DOUBLE
               / count(*) AS probability
    FROM legs WHERE acct IN (SELECT acct FROM target_accounts) GROUP BY acct
)
SELECT acct, probability, (probability >= 0.3)::INTEGER AS label FROM s
