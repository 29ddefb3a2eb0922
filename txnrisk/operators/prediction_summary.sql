-- Rows with a label, positives and their share.
SELECT count(*) AS scored_rows,
       count(*) FILTER (WHERE CAST(label AS DOUBLE) = 1) AS positives,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE CAST(label AS DOUBLE) = 1))::DOUBLE / count(*) END AS positive_share
FROM pred_current WHERE label IS NOT NULL
