-- Sportsbook codes (after aliasing) used by no schedule response of the same league.
WITH known AS (
  SELECT leagueSlug, awayTeamSlug AS code FROM decoded_scoreboard_games
  UNION SELECT leagueSlug, homeTeamSlug FROM decoded_scoreboard_games
), book AS (
  SELECT leagueSlug, eventId, awayTeamSlug AS code FROM book_event_rows
  UNION ALL SELECT leagueSlug, eventId, homeTeamSlug FROM book_event_rows
)
SELECT b.leagueSlug, b.code, count(DISTINCT b.eventId) AS events
FROM book b
WHERE b.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.leagueSlug = b.leagueSlug AND k.code = b.code)
GROUP BY b.leagueSlug, b.code
