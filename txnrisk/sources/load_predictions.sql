-- Labels read as numbers and returned as integers; blanks stay null.
SELECT acct::VARCHAR AS acct, TRY_CAST(TRY_CAST(label AS DOUBLE) AS INTEGER) AS label FROM pred_current
