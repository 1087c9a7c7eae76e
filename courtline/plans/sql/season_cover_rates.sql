-- Spread cover rates per team and season.
SELECT g.teamId, s.season, count(*) FILTER (WHERE spreadGrade = 'cover') AS covers,
  count(*) FILTER (WHERE spreadGrade = 'push') AS pushes, count(*) FILTER (WHERE spreadGrade = 'miss') AS misses,
  CAST(count(*) FILTER (WHERE spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE spreadGrade IN ('cover', 'miss')), 0) AS beatPct
FROM graded_lines g JOIN game_seasons s ON s.gameId = g.gameId
GROUP BY g.teamId, s.season
