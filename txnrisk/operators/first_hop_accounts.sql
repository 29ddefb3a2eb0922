-- Non-null peers of alert accounts' legs that are not alert accounts themselves.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
hop AS (
    SELECT DISTINCT l.peer AS acct FROM legs l
    WHERE l.peer IS NOT NULL AND l.acct IN (SELECT acct FROM alert)
      AND l.peer NOT IN (SELECT acct FROM alert)
)
SELECT acct FROM hop
