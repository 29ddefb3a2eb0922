-- Per training label: accounts, and those whose every leg has an alert or first-hop peer.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
hop AS (
    SELECT DISTINCT l.peer AS acct FROM legs l
    WHERE l.peer IS NOT NULL AND l.acct IN (SELECT acct FROM alert)
      AND l.peer NOT IN (SELECT acct FROM alert)
),
per AS (
    SELECT acct, count(*) AS n,
           count(*) FILTER (WHERE peer IN (SELECT acct FROM alert) OR peer IN (SELECT acct FROM hop)) AS exposed,
           bool_or(acct_type = 1) AS home
    FROM legs GROUP BY acct
),
train AS (
    SELECT acct, n, exposed, (acct IN (SELECT acct FROM alert))::INTEGER AS label FROM per
    WHERE home AND acct NOT IN (SELECT acct FROM target_accounts)
)
SELECT label, count(*) AS accounts, count(*) FILTER (WHERE exposed = n) AS covered,
       (count(*) FILTER (WHERE exposed = n))::DOUBLE / count(*) AS covered_share
FROM train GROUP BY label
