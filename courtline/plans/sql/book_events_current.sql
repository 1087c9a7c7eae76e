-- Current events: valid rows only, every column from the greatest (pollId, eventPos) of each event.
SELECT r.eventId, r.startDate, r.awayTeamSlug, r.homeTeamSlug, r.awayTeamName, r.homeTeamName, r.leagueSlug, r.pollId
FROM book_event_rows r
ANTI JOIN validate_book_events v ON v.pollId = r.pollId AND v.eventPos = r.eventPos
QUALIFY row_number() OVER (PARTITION BY r.eventId ORDER BY r.pollId DESC, r.eventPos DESC) = 1
