-- Every pair of rows of the two runs sharing an account.
WITH new AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_current),
old AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_previous),
pairs AS (SELECT n.acct, n.label AS label_new, o.label AS label_old FROM new n JOIN old o ON n.acct = o.acct)
SELECT acct, label_new, label_old FROM pairs
