-- Activity and alert exposure of each unflagged home-bank account as of three days, and whether a flag followed.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, from_acct_type AS acct_type,
           txn_amt AS amt, txn_date AS day
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, to_acct_type, txn_amt, txn_date
    FROM transfers WHERE to_acct IS NOT NULL
),
flags AS (SELECT acct, min(event_date) AS flag_day FROM alert_accounts GROUP BY acct),
days AS (SELECT unnest([30, 60, 90])::INTEGER AS s),
seen AS (
    SELECT s, l.acct, is_send, acct_type, amt, day, coalesce(f.flag_day <= s, FALSE) AS hit
    FROM days JOIN legs l ON l.day <= s LEFT JOIN flags f ON f.acct = l.peer
)
SELECT s AS snapshot_day, seen.acct,
       count(*) FILTER (WHERE is_send) AS send_count,
       count(*) FILTER (WHERE NOT is_send) AS recv_count,
       coalesce(sum(amt) FILTER (WHERE is_send), 0)::DOUBLE AS total_send_amt,
       coalesce(sum(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS total_recv_amt,
       count(*) FILTER (WHERE day > s - 30) AS recent_count,
       count(*) FILTER (WHERE hit) AS alert_count,
       coalesce(sum(amt) FILTER (WHERE hit), 0)::DOUBLE AS alert_amt,
       coalesce(any_value(own.flag_day) <= s + 30, FALSE)::INTEGER AS label
FROM seen LEFT JOIN flags own ON own.acct = seen.acct
WHERE seen.acct NOT IN (SELECT acct FROM target_accounts WHERE acct IS NOT NULL)
GROUP BY s, seen.acct
HAVING bool_or(acct_type = 1) AND coalesce(any_value(own.flag_day) > s, TRUE)
