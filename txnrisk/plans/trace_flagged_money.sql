-- Receivers of money passed on from flagged accounts within three days at each step.
WITH RECURSIVE alert AS (SELECT DISTINCT acct FROM alert_accounts),
edges AS (
    SELECT DISTINCT from_acct, to_acct, txn_date AS day FROM transfers
    WHERE to_acct IS NOT NULL AND to_acct <> from_acct
),
steps AS (
    SELECT e.from_acct, e.to_acct, e.day, 1 AS hops FROM edges e JOIN alert a ON a.acct = e.from_acct
    UNION
    SELECT e.from_acct, e.to_acct, e.day, s.hops + 1
    FROM (SELECT to_acct, day, min(hops) AS hops FROM steps GROUP BY ALL) s
    JOIN edges e ON e.from_acct = s.to_acct AND e.day BETWEEN s.day AND s.day + 3
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.steps r WHERE r.from_acct = e.from_acct AND r.to_acct = e.to_acct AND r.day = e.day)
),
traced AS (SELECT from_acct, to_acct, day, min(hops) AS hops FROM steps GROUP BY ALL)
SELECT t.to_acct AS acct, min(hops)::INTEGER AS hops, min(txn_date) AS first_day, count(*) AS traced_count,
       coalesce(sum(txn_amt), 0)::DOUBLE AS traced_amt
FROM transfers t JOIN traced ON traced.from_acct = t.from_acct AND traced.to_acct = t.to_acct AND traced.day = t.txn_date
WHERE t.to_acct NOT IN (SELECT acct FROM alert)
GROUP BY t.to_acct
