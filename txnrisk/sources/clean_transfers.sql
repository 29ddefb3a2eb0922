-- Each transfer once, with the number of its deliveries and why it cannot be used.
WITH typed AS (
    SELECT * REPLACE (CASE WHEN isnan(txn_amt) THEN NULL ELSE txn_amt END AS txn_amt,
                      CASE WHEN upper(currency_type) = 'TWD' THEN 'TWD' ELSE currency_type END AS currency_type)
    FROM transfers
)
SELECT from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, txn_amt, txn_date, txn_time, currency_type,
       channel_type, count(*) AS copies,
       CASE WHEN to_acct IS NULL THEN 'no receiver' WHEN txn_amt IS NULL THEN 'no amount' END AS reason
FROM typed GROUP BY ALL
