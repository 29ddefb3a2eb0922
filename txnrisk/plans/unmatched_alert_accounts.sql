-- Distinct alert ids matching no transfer account; whether lower-casing explains it.
WITH seen AS (
    SELECT from_acct AS acct FROM transfers WHERE from_acct IS NOT NULL
    UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL
)
SELECT a.acct, lower(a.acct) IN (SELECT lower(acct) FROM seen) AS case_match
FROM (SELECT DISTINCT acct FROM alert_accounts WHERE acct IS NOT NULL) a
WHERE a.acct NOT IN (SELECT acct FROM seen)
