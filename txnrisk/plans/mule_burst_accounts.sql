-- Runs of three days in which an account hears from at least 5 distinct senders
-- and, from the first inflow until three days after the run, passes at least 80%
-- of the money on in 1-3 larger transfers.
WITH inflow AS (
    SELECT to_acct AS acct, txn_date - back AS window_start,
           count(DISTINCT from_acct) AS senders,
           count(*) AS in_count,
           coalesce(sum(txn_amt), 0)::DOUBLE AS in_amt,
           avg(txn_amt) AS in_mean,
           min(txn_date) AS first_day
    FROM transfers, (VALUES (0), (1), (2)) AS days(back)
    WHERE to_acct IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
    HAVING senders >= 5 AND in_amt > 0
)
SELECT i.acct, i.window_start, i.senders, i.in_count, i.in_amt, count(*) AS out_count,
       coalesce(sum(o.txn_amt), 0)::DOUBLE AS out_amt,
       coalesce(sum(o.txn_amt), 0)::DOUBLE / i.in_amt AS pass_through,
       i.acct IN (SELECT acct FROM alert_accounts WHERE acct IS NOT NULL) AS is_alert
FROM inflow i JOIN transfers o
  ON o.from_acct = i.acct AND o.txn_date >= i.first_day AND o.txn_date < i.window_start + 6
GROUP BY i.acct, i.window_start, i.senders, i.in_count, i.in_amt, i.in_mean
HAVING count(*) <= 3 AND coalesce(sum(o.txn_amt), 0) >= 0.8 * i.in_amt
   AND avg(o.txn_amt) > i.in_mean
