-- Paired rows, same and different labels (a null is different), shares.
WITH new AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_current),
old AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_previous),
pairs AS (SELECT n.acct, n.label AS label_new, o.label AS label_old FROM new n JOIN old o ON n.acct = o.acct)
SELECT count(*) AS paired_rows,
       count(*) FILTER (WHERE label_new = label_old) AS same_count,
       count(*) - count(*) FILTER (WHERE label_new = label_old) AS diff_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label_new = label_old))::DOUBLE / count(*) END AS same_share,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) - count(*) FILTER (WHERE label_new = label_old))::DOUBLE / count(*) END AS diff_share
FROM pairs
