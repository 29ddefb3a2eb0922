-- Final alert exposure after the whole stream, for accounts with an alert leg.
WITH legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_send, txn_amt AS amt
    FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, FALSE, txn_amt FROM transfers WHERE to_acct IS NOT NULL
)
SELECT acct,
       count(*) FILTER (WHERE is_send) AS alert_send_count,
       count(*) FILTER (WHERE NOT is_send) AS alert_recv_count,
       coalesce(sum(amt) FILTER (WHERE is_send), 0)::DOUBLE AS alert_send_amt,
       coalesce(sum(amt) FILTER (WHERE NOT is_send), 0)::DOUBLE AS alert_recv_amt
FROM legs WHERE peer IN (SELECT acct FROM alert_accounts WHERE acct IS NOT NULL)
GROUP BY acct
