-- Legs whose peer is an alert account: count, total, mean and largest amount.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
alert AS (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL),
flagged AS (SELECT l.*, l.peer IN (SELECT acct FROM alert) AS hit FROM legs l)
SELECT acct,
       count(*) FILTER (WHERE is_send AND hit) AS alert_send_count,
       coalesce(sum(amt) FILTER (WHERE is_send AND hit), 0)::DOUBLE AS alert_send_amt,
       coalesce(avg(amt) FILTER (WHERE is_send AND hit), 0)::DOUBLE AS alert_send_avg,
       coalesce(max(amt) FILTER (WHERE is_send AND hit), 0)::DOUBLE AS alert_send_max,
       count(*) FILTER (WHERE NOT is_send AND hit) AS alert_recv_count,
       coalesce(sum(amt) FILTER (WHERE NOT is_send AND hit), 0)::DOUBLE AS alert_recv_amt,
       coalesce(avg(amt) FILTER (WHERE NOT is_send AND hit), 0)::DOUBLE AS alert_recv_avg,
       coalesce(max(amt) FILTER (WHERE NOT is_send AND hit), 0)::DOUBLE AS alert_recv_max
FROM flagged GROUP BY acct
