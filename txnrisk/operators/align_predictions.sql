-- Every target row with its current label; null where none exists.
SELECT t.acct, CAST(p.label AS DOUBLE)::INTEGER AS label
FROM target_accounts t LEFT JOIN pred_current p ON t.acct = p.acct
