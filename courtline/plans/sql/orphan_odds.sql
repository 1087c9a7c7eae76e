-- Stored odds rows whose event has no current event row.
SELECT * FROM ingest_odds WHERE eventId NOT IN (SELECT eventId FROM book_events_current)
