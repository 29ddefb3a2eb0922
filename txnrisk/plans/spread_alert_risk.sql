-- Risk spread from flagged accounts along transfers in twenty rounds.
WITH RECURSIVE legs AS (
    SELECT from_acct AS acct, to_acct AS peer FROM transfers WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct FROM transfers WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
),
pairs AS (SELECT acct, peer, count(*) AS n FROM legs GROUP BY ALL),
accounts AS (
    SELECT acct, sum(n)::BIGINT AS legs, acct IN (SELECT acct FROM alert_accounts) AS flagged
    FROM pairs GROUP BY acct
),
base AS (
    SELECT acct, legs, legs / sum(legs) OVER () AS share,
           CASE WHEN flagged THEN 1.0 / count(*) FILTER (WHERE flagged) OVER () ELSE 0 END::DOUBLE AS start
    FROM accounts
),
scores AS (
    SELECT 0 AS round, acct, start AS score FROM base
    UNION ALL
    SELECT s.round + 1, p.acct, 0.15::DOUBLE * any_value(b.start) + 0.85::DOUBLE * sum(s.score * p.n / giver.legs)
    FROM scores s JOIN pairs p ON p.peer = s.acct JOIN base giver ON giver.acct = s.acct JOIN base b ON b.acct = p.acct
    WHERE s.round < 20 GROUP BY s.round, p.acct
)
SELECT b.acct, b.legs, s.score, s.score / b.share AS lift
FROM base b JOIN scores s ON s.acct = b.acct AND s.round = 20
