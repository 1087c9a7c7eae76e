-- Each link once per distinct team code (home or away) of its event.
SELECT DISTINCT c.code AS team_slug, l.dk_event_id, l.nba_game_id, l.game_date
FROM event_game_links l
JOIN book_events_current e ON e.eventId = l.dk_event_id
CROSS JOIN (VALUES (1), (2)) AS s(side)
CROSS JOIN LATERAL (SELECT CASE WHEN s.side = 1 THEN e.homeTeamSlug ELSE e.awayTeamSlug END AS code) c
WHERE c.code IS NOT NULL
