-- Per player, team and season: games, games played and per-game averages over games played.
SELECT p.playerId, p.teamId, s.season, count(*) AS games, count(*) FILTER (WHERE p.min > 0) AS gamesPlayed,
  avg(p.min) FILTER (WHERE p.min > 0) AS minPerGame,
  avg(p.pts) FILTER (WHERE p.min > 0) AS ptsPerGame,
  avg(p.reb) FILTER (WHERE p.min > 0) AS rebPerGame,
  avg(p.ast) FILTER (WHERE p.min > 0) AS astPerGame,
  CAST(sum(p.fgm) FILTER (WHERE p.min > 0) AS DOUBLE) / nullif(sum(p.fga) FILTER (WHERE p.min > 0), 0) AS fgPct,
  CAST(sum(p.fg3M) FILTER (WHERE p.min > 0) AS DOUBLE) / nullif(sum(p.fg3A) FILTER (WHERE p.min > 0), 0) AS fg3Pct,
  CAST(sum(p.ftm) FILTER (WHERE p.min > 0) AS DOUBLE) / nullif(sum(p.fta) FILTER (WHERE p.min > 0), 0) AS ftPct
FROM ingest_stats p JOIN game_seasons s ON s.gameId = p.gameId
GROUP BY p.playerId, p.teamId, s.season
