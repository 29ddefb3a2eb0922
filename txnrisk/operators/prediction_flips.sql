-- Pairs changed from 0 to 1 and from 1 to 0.
WITH new AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_current),
old AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_previous),
pairs AS (SELECT n.acct, n.label AS label_new, o.label AS label_old FROM new n JOIN old o ON n.acct = o.acct)
SELECT count(*) FILTER (WHERE label_old = 0 AND label_new = 1) AS old0_new1,
       count(*) FILTER (WHERE label_old = 1 AND label_new = 0) AS old1_new0
FROM pairs
