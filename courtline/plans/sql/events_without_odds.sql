-- Current events without any stored odds row.
SELECT * FROM book_events_current WHERE eventId NOT IN (SELECT eventId FROM ingest_odds)
