-- Spread cover rates per team and days of rest since its previous game day.
WITH sides AS (
  SELECT gameId, homeTeamId AS teamId, CAST(gameEt AS DATE) AS d FROM games_current
  UNION ALL
  SELECT gameId, awayTeamId, CAST(gameEt AS DATE) FROM games_current
), days AS (
  SELECT DISTINCT teamId, d FROM sides WHERE teamId IS NOT NULL AND d IS NOT NULL
), rest AS (
  SELECT teamId, d, gap AS restDays
  FROM (SELECT teamId, d, datediff('day', lag(d) OVER (PARTITION BY teamId ORDER BY d), d) - 1 AS gap FROM days)
), graded AS (
  SELECT g.teamId, r.restDays, g.spreadGrade
  FROM graded_lines g
  JOIN sides s ON s.gameId = g.gameId AND s.teamId = g.teamId
  JOIN rest r ON r.teamId = s.teamId AND r.d = s.d
)
SELECT teamId, restDays, count(*) FILTER (WHERE spreadGrade = 'cover') AS covers,
  count(*) FILTER (WHERE spreadGrade = 'push') AS pushes,
  count(*) FILTER (WHERE spreadGrade = 'miss') AS misses,
  CAST(count(*) FILTER (WHERE spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE spreadGrade IN ('cover', 'miss')), 0) AS beatPct
FROM graded GROUP BY teamId, restDays
