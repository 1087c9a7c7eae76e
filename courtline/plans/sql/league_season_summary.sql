-- Per league and season: games, home and favourite cover shares, and over share.
SELECT e.leagueSlug, s.season, count(DISTINCT g.gameId) AS games,
  CAST(count(*) FILTER (WHERE g.teamType = 'Home' AND g.spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE g.teamType = 'Home' AND g.spreadGrade IN ('cover', 'miss')), 0) AS homeCoverPct,
  CAST(count(*) FILTER (WHERE g.spreadLine < 0 AND g.spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE g.spreadLine < 0 AND g.spreadGrade IN ('cover', 'miss')), 0) AS favCoverPct,
  CAST(count(*) FILTER (WHERE g.teamType = 'Home' AND g.totalGrade = 'over') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE g.teamType = 'Home' AND g.totalGrade IN ('over', 'under')), 0) AS overPct
FROM graded_lines g
JOIN book_events_current e ON e.eventId = g.eventId
JOIN game_seasons s ON s.gameId = g.gameId
GROUP BY e.leagueSlug, s.season
