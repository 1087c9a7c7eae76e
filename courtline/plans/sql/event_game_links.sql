-- Event-game pairs with equal calendar date and equal home code.
SELECT e.eventId AS dk_event_id, g.gameId AS nba_game_id, CAST(e.startDate AS DATE) AS game_date
FROM book_events_current e
JOIN games_current g ON CAST(e.startDate AS DATE) = CAST(g.gameEt AS DATE) AND e.homeTeamSlug = g.homeTeamSlug
