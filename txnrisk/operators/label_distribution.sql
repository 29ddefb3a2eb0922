-- Rows, ones, zeros and mean label of each run.
WITH new AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_current),
old AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_previous),
pairs AS (SELECT n.acct, n.label AS label_new, o.label AS label_old FROM new n JOIN old o ON n.acct = o.acct)
SELECT 'new' AS run, count(*) AS rows, coalesce(sum(label), 0)::BIGINT AS ones,
       count(*) FILTER (WHERE label = 0) AS zeros, avg(label)::DOUBLE AS mean FROM new
UNION ALL
SELECT 'old', count(*), coalesce(sum(label), 0)::BIGINT, count(*) FILTER (WHERE label = 0),
       avg(label)::DOUBLE FROM old
