-- Typed player base rows; minutes fractional, turnovers whole.
SELECT pollId, rowPos, gameId, playerId, teamId, wl, min_d AS min, pts, fgm, fga, fg3M, fg3A, ftm, fta,
  oreb, dreb, reb, ast, TRY_CAST(trunc(tov_d) AS INTEGER) AS tov, stl, blk, blka, pf, pfd
FROM decoded_log_rows WHERE feed = 'player_base'
