-- Team points against the sum of the team's player points.
SELECT t.gameId, t.teamId, t.pts AS teamPts, p.playerPts, coalesce(p.players, 0) AS players,
  t.pts - p.playerPts AS diff, coalesce(t.pts - p.playerPts = 0, false) AS matches
FROM team_logs_current t
LEFT JOIN (SELECT gameId, teamId, CAST(sum(pts) AS BIGINT) AS playerPts, count(*) AS players
           FROM ingest_stats GROUP BY gameId, teamId) p
  ON p.gameId = t.gameId AND p.teamId = t.teamId
