-- What a written run reads back as: acct and integer label, every row kept.
SELECT acct::VARCHAR AS acct, TRY_CAST(TRY_CAST(label AS DOUBLE) AS INTEGER) AS label FROM pred_current
