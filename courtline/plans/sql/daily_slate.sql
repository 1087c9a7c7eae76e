-- The latest scheduled day's games with their linked events' current lines.
SELECT g.gameId, g.gameEt, g.awayTeamSlug, g.homeTeamSlug, l.dk_event_id AS eventId,
  h.spreadLine AS homeSpreadLine, h.totalPointsLine, h.oddsMoneyline AS homeMoneyline, a.oddsMoneyline AS awayMoneyline
FROM games_current g
LEFT JOIN event_game_links l ON l.nba_game_id = g.gameId
LEFT JOIN ingest_odds h ON h.eventId = l.dk_event_id AND h.teamType = 'Home'
LEFT JOIN ingest_odds a ON a.eventId = l.dk_event_id AND a.teamType = 'Away'
WHERE CAST(g.gameEt AS DATE) = (SELECT max(CAST(gameEt AS DATE)) FROM games_current)
