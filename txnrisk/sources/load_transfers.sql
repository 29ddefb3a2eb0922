-- The nine typed transfer columns, every row kept.
SELECT from_acct::VARCHAR AS from_acct, TRY_CAST(from_acct_type AS INTEGER) AS from_acct_type,
       to_acct::VARCHAR AS to_acct, TRY_CAST(to_acct_type AS INTEGER) AS to_acct_type,
       is_self_txn::VARCHAR AS is_self_txn,
       CASE WHEN isnan(TRY_CAST(txn_amt AS DOUBLE)) THEN NULL ELSE TRY_CAST(txn_amt AS DOUBLE) END AS txn_amt,
       TRY_CAST(txn_date AS INTEGER) AS txn_date,
       currency_type::VARCHAR AS currency_type, channel_type::VARCHAR AS channel_type
FROM transfers
