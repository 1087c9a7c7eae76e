-- Ranges of consecutive days with games that lack team or player logs.
WITH due AS (
  SELECT l.leagueSlug, CAST(g.gameEt AS DATE) AS day, g.*
  FROM games_current g JOIN decoded_game_leagues l USING (gameId)
  WHERE CAST(g.gameEt AS DATE) <= (SELECT max(dateTo) FROM log_polls p WHERE p.leagueSlug = l.leagueSlug)
), lacking AS (
  SELECT leagueSlug, 'team' AS grain, day FROM due
  WHERE (SELECT count(DISTINCT teamId) FROM team_logs_current t WHERE t.gameId = due.gameId AND t.teamId IN (homeTeamId, awayTeamId)) < 2
  UNION ALL
  SELECT leagueSlug, 'player', day FROM due
  WHERE (SELECT count(DISTINCT teamId) FROM ingest_stats t WHERE t.gameId = due.gameId AND t.teamId IN (homeTeamId, awayTeamId)) < 2
), days AS (
  SELECT leagueSlug, grain, day, count(*) AS games,
         day - CAST(row_number() OVER (PARTITION BY leagueSlug, grain ORDER BY day) AS INTEGER) AS run
  FROM lacking GROUP BY leagueSlug, grain, day
)
SELECT leagueSlug, grain, min(day) AS dateFrom, max(day) AS dateTo, CAST(sum(games) AS BIGINT) AS games
FROM days GROUP BY leagueSlug, grain, run
