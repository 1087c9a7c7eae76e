-- Current team logs: valid rows, every column from the latest run.
SELECT t.gameId, t.teamId, t.wl, t.pts, t.fgm, t.fga, t.fg3M, t.fg3A, t.ftm, t.fta, t.oreb, t.dreb, t.reb, t.ast, t.tov,
  t.stl, t.blk, t.blka, t.pf, t.pfd, t.poss, t.min, t.pollId
FROM poll_team_logs t
ANTI JOIN validate_team_logs v ON v.pollId = t.pollId AND v.gameId = t.gameId AND v.teamId = t.teamId
QUALIFY row_number() OVER (PARTITION BY t.gameId, t.teamId ORDER BY t.pollId DESC) = 1
