-- Shares of legs and money touching alert accounts directly or one hop away.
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
),
s AS (
    SELECT acct,
           count(*) FILTER (WHERE is_send) AS sc, count(*) FILTER (WHERE NOT is_send) AS rc,
           count(*) FILTER (WHERE is_send AND peer IN (SELECT acct FROM alert)) AS asc_,
           count(*) FILTER (WHERE NOT is_send AND peer IN (SELECT acct FROM alert)) AS arc,
           coalesce(sum(amt) FILTER (WHERE peer IN (SELECT acct FROM alert)), 0) AS aamt,
           coalesce(sum(amt), 0) AS tamt,
           count(*) FILTER (WHERE peer IN (SELECT acct FROM hop)) AS ic
    FROM legs GROUP BY acct
)
SELECT acct,
       (asc_::DOUBLE / (sc + 1))::DOUBLE AS alert_send_ratio,
       (arc::DOUBLE / (rc + 1))::DOUBLE AS alert_recv_ratio,
       ((asc_ + arc)::DOUBLE / (sc + rc + 1))::DOUBLE AS alert_total_ratio,
       CASE WHEN tamt + 1 = 0 THEN 0 ELSE aamt / (tamt + 1) END::DOUBLE AS alert_amt_ratio,
       (ic::DOUBLE / (sc + rc + 1))::DOUBLE AS indirect_alert_ratio
FROM s
