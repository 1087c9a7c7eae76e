-- Current events with the start time on the America/New_York wall clock, daylight saving included.
-- Stored start times are the UTC time minus five hours, so five hours are added back first.
SELECT eventId,
  CAST(timezone('America/New_York', timezone('UTC', startDate + INTERVAL 5 HOUR)) AS TIMESTAMP) AS startDate,
  awayTeamSlug, homeTeamSlug, awayTeamName, homeTeamName, leagueSlug, pollId
FROM book_events_current
