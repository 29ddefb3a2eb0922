-- Training rows, positives, their rate, and scoring rows.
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
SELECT (SELECT count(*) FROM labelled) AS training_rows,
       (SELECT coalesce(sum(label), 0) FROM labelled)::BIGINT AS training_positives,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE sum(label)::DOUBLE / count(*) END FROM labelled)
           AS positive_rate,
       (SELECT count(*) FROM types WHERE acct IN (SELECT acct FROM target_accounts)) AS scoring_rows
