-- Team base rows joined with possessions of the same run; a repeated key keeps its last row on each side.
SELECT b.pollId, b.gameId, b.teamId, b.wl, b.pts, b.fgm, b.fga, b.fg3M, b.fg3A, b.ftm, b.fta, b.oreb, b.dreb, b.reb,
  b.ast, b.tov, b.stl, b.blk, b.blka, b.pf, b.pfd, a.poss, b.min
FROM (SELECT * FROM team_base_rows QUALIFY row_number() OVER (PARTITION BY pollId, gameId, teamId ORDER BY rowPos DESC) = 1) b
JOIN (SELECT * FROM team_advanced_rows QUALIFY row_number() OVER (PARTITION BY pollId, gameId, teamId ORDER BY rowPos DESC) = 1) a
  ON a.pollId = b.pollId AND a.gameId = b.gameId AND a.teamId = b.teamId
