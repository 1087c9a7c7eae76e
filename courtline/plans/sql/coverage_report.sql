-- Full outer match of games and events on date and away code.
SELECT coalesce(g.awayTeamSlug, e.awayTeamSlug) AS awayteamslug,
  CAST(g.gameEt AS DATE) AS gameet, CASE WHEN g.gameId IS NOT NULL THEN true END AS nba,
  CAST(e.startDate AS DATE) AS startdate, CASE WHEN e.eventId IS NOT NULL THEN true END AS odds
FROM games_current g
FULL JOIN book_events_current e
  ON CAST(g.gameEt AS DATE) = CAST(e.startDate AS DATE) AND g.awayTeamSlug = e.awayTeamSlug
