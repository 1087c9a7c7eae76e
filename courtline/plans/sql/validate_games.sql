-- Candidate game rows breaking the stored table's rules, with every reason sorted.
SELECT pollId, gamePos, gameId, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN gameId IS NULL THEN 'null:gameId' END,
    CASE WHEN gameEt IS NULL THEN 'null:gameEt' END,
    CASE WHEN awayTeamId IS NULL THEN 'null:awayTeamId' END,
    CASE WHEN awayTeamSlug IS NULL THEN 'null:awayTeamSlug' END,
    CASE WHEN awayTeamName IS NULL THEN 'null:awayTeamName' END,
    CASE WHEN homeTeamId IS NULL THEN 'null:homeTeamId' END,
    CASE WHEN homeTeamSlug IS NULL THEN 'null:homeTeamSlug' END,
    CASE WHEN homeTeamName IS NULL THEN 'null:homeTeamName' END,
    CASE WHEN length(gameId) > 25 THEN 'length:gameId' END,
    CASE WHEN length(awayTeamSlug) > 3 THEN 'length:awayTeamSlug' END,
    CASE WHEN length(homeTeamSlug) > 3 THEN 'length:homeTeamSlug' END,
    CASE WHEN length(awayTeamName) > 30 THEN 'length:awayTeamName' END,
    CASE WHEN length(homeTeamName) > 30 THEN 'length:homeTeamName' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM scoreboard_games
) WHERE len(reasons) > 0
