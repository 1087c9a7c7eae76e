-- Scheduled games with both teams' final points.
SELECT g.gameId, CAST(g.gameEt AS DATE) AS gameDate, g.homeTeamId, g.awayTeamId,
  h.pts AS homePts, a.pts AS awayPts, h.pts - a.pts AS margin, h.pts + a.pts AS totalPts
FROM games_current g
LEFT JOIN team_logs_current h ON h.gameId = g.gameId AND h.teamId = g.homeTeamId
LEFT JOIN team_logs_current a ON a.gameId = g.gameId AND a.teamId = g.awayTeamId
