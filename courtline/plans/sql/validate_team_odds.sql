-- Candidate odds rows breaking the stored table's rules.
SELECT pollId, eventId, teamType, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN eventId IS NULL THEN 'null:eventId' END,
    CASE WHEN teamType IS NULL THEN 'null:teamType' END,
    CASE WHEN length(teamType) > 4 THEN 'length:teamType' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM poll_team_odds
) WHERE len(reasons) > 0
