-- Every roster player of a team and season against every team game of that season, and whether they played.
WITH ps AS (
  SELECT p.*, s.season FROM ingest_stats p JOIN game_seasons s ON s.gameId = p.gameId
), roster AS (
  SELECT DISTINCT teamId, season, playerId FROM ps
), team_games AS (
  SELECT t.teamId, s.season, t.gameId FROM team_logs_current t JOIN game_seasons s ON s.gameId = t.gameId
)
SELECT r.teamId, r.season, r.playerId, g.gameId,
  EXISTS (SELECT 1 FROM ps WHERE ps.gameId = g.gameId AND ps.playerId = r.playerId AND ps.teamId = r.teamId AND ps.min > 0) AS played
FROM roster r JOIN team_games g ON g.teamId = r.teamId AND g.season = r.season
