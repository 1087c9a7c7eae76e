-- Runs of a player's games for the same team, and the team games missed within each.
WITH played AS (
  SELECT p.playerId, p.teamId, p.gameId, g.gameEt,
         row_number() OVER (PARTITION BY p.playerId ORDER BY g.gameEt, p.gameId) AS nth,
         row_number() OVER (PARTITION BY p.playerId, p.teamId ORDER BY g.gameEt, p.gameId) AS nth_for_team
  FROM ingest_stats p JOIN games_current g USING (gameId)
  WHERE p.min > 0
), runs AS (
  SELECT playerId, teamId, min(gameEt) AS starts, max(gameEt) AS ends, count(*) AS games, list(gameId) AS own, min(nth) AS first_nth
  FROM played GROUP BY playerId, teamId, nth - nth_for_team
)
SELECT playerId,
       CAST(row_number() OVER w AS INTEGER) AS stint,
       teamId, CAST(starts AS DATE) AS firstDate, CAST(ends AS DATE) AS lastDate, games,
       (SELECT count(*) FROM team_logs_current t JOIN games_current g USING (gameId)
        WHERE t.teamId = runs.teamId AND g.gameEt BETWEEN runs.starts AND runs.ends AND NOT list_contains(runs.own, t.gameId)) AS missed,
       lead(teamId) OVER w AS nextTeamId
FROM runs
WINDOW w AS (PARTITION BY playerId ORDER BY first_nth)
