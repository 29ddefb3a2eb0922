-- Leg counts per account, once per type code of the account.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
counts AS (
    SELECT acct, count(*) FILTER (WHERE is_send) AS send_count,
           count(*) FILTER (WHERE NOT is_send) AS recv_count
    FROM legs GROUP BY acct
),
types AS (SELECT DISTINCT acct, acct_type FROM legs)
SELECT c.acct, t.acct_type, c.send_count, c.recv_count
FROM counts c JOIN types t ON c.acct = t.acct
