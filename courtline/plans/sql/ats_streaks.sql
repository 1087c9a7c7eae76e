-- Each team's current run of covers or misses, by a plain window over its graded games (pushes skipped; of several
-- events linked to one game, the greatest id counts).
WITH g AS (
  SELECT teamId, gameId, gameDate, spreadGrade,
    row_number() OVER (PARTITION BY teamId ORDER BY gameDate DESC, gameId DESC) AS back
  FROM (
    SELECT * FROM graded_lines WHERE spreadGrade IN ('cover', 'miss')
    QUALIFY row_number() OVER (PARTITION BY teamId, gameId ORDER BY eventId DESC) = 1
  )
), latest AS (
  SELECT teamId, spreadGrade AS streakType, gameDate AS lastGameDate FROM g WHERE back = 1
), firstBreak AS (
  SELECT g.teamId, min(g.back) AS breakBack FROM g JOIN latest l ON l.teamId = g.teamId
  WHERE g.spreadGrade <> l.streakType GROUP BY g.teamId
)
SELECT l.teamId, l.streakType,
  CAST(coalesce(b.breakBack - 1, (SELECT count(*) FROM g WHERE g.teamId = l.teamId)) AS BIGINT) AS streakLength,
  l.lastGameDate
FROM latest l LEFT JOIN firstBreak b ON b.teamId = l.teamId
