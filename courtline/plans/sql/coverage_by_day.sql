-- Per day: games and events, and how many of each are linked.
WITH g AS (
  SELECT CAST(gameEt AS DATE) AS gameDate, count(*) AS games,
    count(*) FILTER (WHERE gameId IN (SELECT nba_game_id FROM event_game_links)) AS linkedGames
  FROM games_current GROUP BY 1
), e AS (
  SELECT CAST(startDate AS DATE) AS gameDate, count(*) AS events,
    count(*) FILTER (WHERE eventId IN (SELECT dk_event_id FROM event_game_links)) AS linkedEvents
  FROM book_events_current GROUP BY 1
)
SELECT coalesce(g.gameDate, e.gameDate) AS gameDate, coalesce(games, 0) AS games, coalesce(linkedGames, 0) AS linkedGames,
  coalesce(events, 0) AS events, coalesce(linkedEvents, 0) AS linkedEvents
FROM g FULL JOIN e ON g.gameDate = e.gameDate
