-- Typed team base rows; minutes truncated to whole minutes, turnovers fractional.
SELECT pollId, rowPos, gameId, teamId, wl, TRY_CAST(trunc(min_d) AS INTEGER) AS min, pts, fgm, fga, fg3M, fg3A, ftm, fta,
  oreb, dreb, reb, ast, tov_d AS tov, stl, blk, blka, pf, pfd
FROM decoded_log_rows WHERE feed = 'team_base'
