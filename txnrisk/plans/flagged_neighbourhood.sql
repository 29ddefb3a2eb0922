-- Each first-hop account: legs, alert legs, distinct alert peers, alert money.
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
)
SELECT h.acct,
       count(l.acct) AS total_legs,
       count(l.acct) FILTER (WHERE l.peer IN (SELECT acct FROM alert)) AS alert_legs,
       count(DISTINCT l.peer) FILTER (WHERE l.peer IN (SELECT acct FROM alert)) AS alert_peers,
       coalesce(sum(l.amt) FILTER (WHERE l.peer IN (SELECT acct FROM alert)), 0)::DOUBLE AS alert_amt
FROM hop h LEFT JOIN legs l ON l.acct = h.acct GROUP BY h.acct
