-- Graded sides by fair win probability band (tenths): sides, expected wins and actual wins.
WITH fair AS (
  SELECT eventId, 'Away' AS teamType, awayFair AS fair FROM market_hold
  UNION ALL
  SELECT eventId, 'Home', homeFair FROM market_hold
), banded AS (
  SELECT least(floor(f.fair * 10), 9) / 10.0 AS bandStart, f.fair, g.moneylineWin
  FROM graded_lines g JOIN fair f ON f.eventId = g.eventId AND f.teamType = g.teamType
  WHERE g.moneylineWin IS NOT NULL
)
SELECT bandStart, bandStart + 0.1 AS bandEnd, count(*) AS sides, sum(fair) AS expectedWins,
  count(*) FILTER (WHERE moneylineWin) AS wins,
  count(*) FILTER (WHERE moneylineWin) / count(*) AS winPct
FROM banded GROUP BY bandStart
