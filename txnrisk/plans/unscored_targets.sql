-- Target rows whose account is in no transfer, repeats kept.
SELECT acct FROM target_accounts
WHERE acct NOT IN (SELECT from_acct FROM transfers WHERE from_acct IS NOT NULL
                   UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL)
