-- Responses that landed in two or more rows.
SELECT source, pollId, count(*) AS copies FROM (
  SELECT 'book' AS source, pollId FROM book_polls
  UNION ALL SELECT 'scoreboard', pollId FROM scoreboard_polls
  UNION ALL SELECT feed, pollId FROM log_polls
) GROUP BY source, pollId HAVING count(*) >= 2
