-- Distinct (account, type code) pairs from both ends; a null code is a value.
SELECT DISTINCT acct, acct_type FROM (
    SELECT from_acct AS acct, from_acct_type AS acct_type FROM transfers
    UNION ALL
    SELECT to_acct, to_acct_type FROM transfers
) WHERE acct IS NOT NULL
