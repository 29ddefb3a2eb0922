-- Balanced weight n / (2 x rows of the label).
WITH types AS (
    SELECT DISTINCT acct, acct_type FROM (
        SELECT from_acct AS acct, from_acct_type AS acct_type FROM transfers
        UNION ALL SELECT to_acct, to_acct_type FROM transfers
    ) WHERE acct IS NOT NULL
),
train AS (
    SELECT DISTINCT acct FROM types
    WHERE acct_type = 1 AND acct NOT IN (SELECT acct FROM target_accounts)
),
labelled AS (
    SELECT acct, (acct IN (SELECT acct FROM alert_accounts WHERE acct IS NOT NULL))::INTEGER AS label
    FROM train
)
SELECT acct, label,
       ((SELECT count(*) FROM labelled)::DOUBLE
        / (2 * count(*) OVER (PARTITION BY label)))::DOUBLE AS weight
FROM labelled
