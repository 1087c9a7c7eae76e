-- Candidate event rows breaking the stored table's rules, with every reason sorted.
SELECT pollId, eventPos, eventId, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN awayTeamName IS NULL THEN 'null:awayTeamName' END,
    CASE WHEN awayTeamSlug IS NULL THEN 'null:awayTeamSlug' END,
    CASE WHEN eventId IS NULL THEN 'null:eventId' END,
    CASE WHEN homeTeamName IS NULL THEN 'null:homeTeamName' END,
    CASE WHEN homeTeamSlug IS NULL THEN 'null:homeTeamSlug' END,
    CASE WHEN leagueSlug IS NULL THEN 'null:leagueSlug' END,
    CASE WHEN startDate IS NULL THEN 'null:startDate' END,
    CASE WHEN length(awayTeamSlug) > 3 THEN 'length:awayTeamSlug' END,
    CASE WHEN length(homeTeamSlug) > 3 THEN 'length:homeTeamSlug' END,
    CASE WHEN length(awayTeamName) > 30 THEN 'length:awayTeamName' END,
    CASE WHEN length(homeTeamName) > 30 THEN 'length:homeTeamName' END,
    CASE WHEN length(leagueSlug) > 10 THEN 'length:leagueSlug' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM book_event_rows
) WHERE len(reasons) > 0
