-- Teams that play on the day and side of an unmapped code, against the same opponent.
WITH support AS (
  SELECT u.leagueSlug, u.code, IF(e.homeTeamSlug = u.code, g.homeTeamSlug, g.awayTeamSlug) AS team_slug, e.eventId, u.events AS listed
  FROM unmapped_codes u
  JOIN book_event_rows e ON e.leagueSlug = u.leagueSlug AND u.code IN (e.homeTeamSlug, e.awayTeamSlug)
  JOIN decoded_game_leagues l ON l.leagueSlug = u.leagueSlug
  JOIN games_current g ON g.gameId = l.gameId AND CAST(g.gameEt AS DATE) = CAST(e.startDate AS DATE)
   AND ((e.homeTeamSlug = u.code AND e.awayTeamSlug = g.awayTeamSlug) OR (e.awayTeamSlug = u.code AND e.homeTeamSlug = g.homeTeamSlug))
), counted AS (
  SELECT leagueSlug, code, team_slug, count(DISTINCT eventId) AS events, any_value(listed) AS listed FROM support GROUP BY ALL
)
SELECT leagueSlug, code, team_slug, events, events / listed AS share,
       NOT EXISTS (SELECT 1 FROM counted o WHERE o.leagueSlug = c.leagueSlug AND o.code = c.code AND o.team_slug <> c.team_slug AND o.events >= c.events) AS best
FROM counted c
