-- Every linked event side with odds and final scores on both sides, graded.
WITH sides AS (
  SELECT l.dk_event_id AS eventId, l.nba_game_id AS gameId, l.game_date AS gameDate, 'Home' AS teamType,
    g.homeTeamId AS teamId, g.awayTeamId AS oppId
  FROM event_game_links l JOIN games_current g ON g.gameId = l.nba_game_id
  UNION ALL
  SELECT l.dk_event_id, l.nba_game_id, l.game_date, 'Away', g.awayTeamId, g.homeTeamId
  FROM event_game_links l JOIN games_current g ON g.gameId = l.nba_game_id
)
SELECT s.eventId, s.gameId, s.teamType, s.teamId, s.gameDate, t.pts, o.pts AS oppPts,
  d.spreadLine, d.totalPointsLine, d.oddsMoneyline,
  CASE WHEN t.pts - o.pts + d.spreadLine > 0 THEN 'cover' WHEN t.pts - o.pts + d.spreadLine = 0 THEN 'push'
       WHEN t.pts - o.pts + d.spreadLine < 0 THEN 'miss' END AS spreadGrade,
  CASE WHEN t.pts + o.pts > d.totalPointsLine THEN 'over' WHEN t.pts + o.pts = d.totalPointsLine THEN 'push'
       WHEN t.pts + o.pts < d.totalPointsLine THEN 'under' END AS totalGrade,
  CASE WHEN d.oddsMoneyline IS NOT NULL THEN t.wl = 'W' END AS moneylineWin
FROM sides s
JOIN ingest_odds d ON d.eventId = s.eventId AND d.teamType = s.teamType
JOIN team_logs_current t ON t.gameId = s.gameId AND t.teamId = s.teamId
JOIN team_logs_current o ON o.gameId = s.gameId AND o.teamId = s.oppId
