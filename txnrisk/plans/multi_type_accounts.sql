-- Accounts with two or more distinct type codes (null counts as a code).
WITH ends AS (
    SELECT from_acct AS acct, from_acct_type AS t FROM transfers WHERE from_acct IS NOT NULL
    UNION ALL SELECT to_acct, to_acct_type FROM transfers WHERE to_acct IS NOT NULL
)
SELECT acct, count(DISTINCT coalesce(t::VARCHAR, 'null')) AS type_codes,
       count(*) FILTER (WHERE t = 1) AS home_legs,
       count(*) FILTER (WHERE t IS DISTINCT FROM 1) AS other_legs
FROM ends GROUP BY acct HAVING count(DISTINCT coalesce(t::VARCHAR, 'null')) >= 2
