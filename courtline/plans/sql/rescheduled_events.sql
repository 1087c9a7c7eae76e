-- Events whose start time took two or more values across polls.
WITH v AS (
  SELECT r.eventId, r.pollId, arg_max(r.startDate, r.eventPos) AS startDate
  FROM book_event_rows r ANTI JOIN validate_book_events x ON x.pollId = r.pollId AND x.eventPos = r.eventPos
  GROUP BY r.eventId, r.pollId
), s AS (
  SELECT *, lag(startDate) OVER (PARTITION BY eventId ORDER BY pollId) AS prev FROM v
)
SELECT eventId, arg_min(startDate, pollId) AS firstStart, arg_max(startDate, pollId) AS lastStart,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> startDate) AS changes
FROM s GROUP BY eventId HAVING count(DISTINCT startDate) >= 2
