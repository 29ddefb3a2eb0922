-- Alert ids as written, repeats kept.
SELECT acct::VARCHAR AS acct FROM alert_accounts
