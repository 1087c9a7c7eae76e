-- Current player logs: valid rows, every column from the latest run except teamId, set by the earliest.
SELECT p.gameId, p.playerId,
  first_value(p.teamId) OVER (PARTITION BY p.gameId, p.playerId ORDER BY p.pollId) AS teamId,
  p.wl, p.min, p.pts, p.fgm, p.fga, p.fg3M, p.fg3A, p.ftm, p.fta, p.oreb, p.dreb, p.reb, p.ast, p.tov, p.stl, p.blk,
  p.blka, p.pf, p.pfd, p.poss, p.pollId
FROM poll_player_logs p
ANTI JOIN validate_player_logs v ON v.pollId = p.pollId AND v.gameId = p.gameId AND v.playerId = p.playerId
QUALIFY row_number() OVER (PARTITION BY p.gameId, p.playerId ORDER BY p.pollId DESC) = 1
