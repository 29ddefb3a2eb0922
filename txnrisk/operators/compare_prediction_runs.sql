-- Both runs' label distributions, agreement and flips in one row.
WITH new AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_current),
old AS (SELECT acct, CAST(label AS DOUBLE)::INTEGER AS label FROM pred_previous),
pairs AS (SELECT n.acct, n.label AS label_new, o.label AS label_old FROM new n JOIN old o ON n.acct = o.acct),
dn AS (SELECT count(*) AS new_rows, coalesce(sum(label), 0)::BIGINT AS new_ones,
              count(*) FILTER (WHERE label = 0) AS new_zeros, avg(label)::DOUBLE AS new_mean FROM new),
dold AS (SELECT count(*) AS old_rows, coalesce(sum(label), 0)::BIGINT AS old_ones,
                count(*) FILTER (WHERE label = 0) AS old_zeros, avg(label)::DOUBLE AS old_mean FROM old),
agree AS (
    SELECT count(*) AS paired_rows,
           count(*) FILTER (WHERE label_new = label_old) AS same_count,
           count(*) FILTER (WHERE label_old = 0 AND label_new = 1) AS old0_new1,
           count(*) FILTER (WHERE label_old = 1 AND label_new = 0) AS old1_new0
    FROM pairs
)
SELECT new_rows, new_ones, new_zeros, new_mean, old_rows, old_ones, old_zeros, old_mean,
       paired_rows, same_count, paired_rows - same_count AS diff_count,
       CASE WHEN paired_rows = 0 THEN NULL ELSE same_count::DOUBLE / paired_rows END AS same_share,
       CASE WHEN paired_rows = 0 THEN NULL ELSE (paired_rows - same_count)::DOUBLE / paired_rows END
           AS diff_share,
       old0_new1, old1_new0
FROM dn, dold, agree
