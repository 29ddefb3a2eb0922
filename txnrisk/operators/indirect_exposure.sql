-- Legs whose peer is a first-hop account: count and total.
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
flagged AS (SELECT l.*, l.peer IN (SELECT acct FROM hop) AS hit FROM legs l)
SELECT acct,
       count(*) FILTER (WHERE is_send AND hit) AS indirect_alert_send_count,
       coalesce(sum(amt) FILTER (WHERE is_send AND hit), 0)::DOUBLE AS indirect_alert_send_amt,
       count(*) FILTER (WHERE NOT is_send AND hit) AS indirect_alert_recv_count,
       coalesce(sum(amt) FILTER (WHERE NOT is_send AND hit), 0)::DOUBLE AS indirect_alert_recv_amt
FROM flagged GROUP BY acct
