-- Per distinct target: legs, alert legs, first-hop legs and its own membership.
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
SELECT t.acct,
       (SELECT count(*) FROM legs l WHERE l.acct = t.acct) AS total_legs,
       (SELECT count(*) FROM legs l WHERE l.acct = t.acct AND l.peer IN (SELECT acct FROM alert)) AS alert_legs,
       (SELECT count(*) FROM legs l WHERE l.acct = t.acct AND l.peer IN (SELECT acct FROM hop)) AS indirect_legs,
       t.acct IN (SELECT acct FROM alert) AS is_alert,
       t.acct IN (SELECT acct FROM hop) AS is_first_hop
FROM (SELECT DISTINCT acct FROM target_accounts) t
