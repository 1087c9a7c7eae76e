-- Candidate player-log rows with a null column or an over-long gameId or wl.
SELECT pollId, gameId, playerId, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN gameId IS NULL THEN 'null:gameId' END, CASE WHEN teamId IS NULL THEN 'null:teamId' END, CASE WHEN playerId IS NULL THEN 'null:playerId' END,
    CASE WHEN wl IS NULL THEN 'null:wl' END, CASE WHEN pts IS NULL THEN 'null:pts' END,
    CASE WHEN fgm IS NULL THEN 'null:fgm' END, CASE WHEN fga IS NULL THEN 'null:fga' END,
    CASE WHEN fg3M IS NULL THEN 'null:fg3M' END, CASE WHEN fg3A IS NULL THEN 'null:fg3A' END,
    CASE WHEN ftm IS NULL THEN 'null:ftm' END, CASE WHEN fta IS NULL THEN 'null:fta' END,
    CASE WHEN oreb IS NULL THEN 'null:oreb' END, CASE WHEN dreb IS NULL THEN 'null:dreb' END,
    CASE WHEN reb IS NULL THEN 'null:reb' END, CASE WHEN ast IS NULL THEN 'null:ast' END,
    CASE WHEN tov IS NULL THEN 'null:tov' END, CASE WHEN stl IS NULL THEN 'null:stl' END,
    CASE WHEN blk IS NULL THEN 'null:blk' END, CASE WHEN blka IS NULL THEN 'null:blka' END,
    CASE WHEN pf IS NULL THEN 'null:pf' END, CASE WHEN pfd IS NULL THEN 'null:pfd' END,
    CASE WHEN poss IS NULL THEN 'null:poss' END, CASE WHEN min IS NULL THEN 'null:min' END,
    CASE WHEN length(gameId) > 25 THEN 'length:gameId' END, CASE WHEN length(wl) > 1 THEN 'length:wl' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM poll_player_logs
) WHERE len(reasons) > 0
