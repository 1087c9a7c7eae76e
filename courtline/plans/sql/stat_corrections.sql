-- Player statistics whose value differed between runs.
WITH v AS (
  SELECT p.* FROM poll_player_logs p
  ANTI JOIN validate_player_logs x ON x.pollId = p.pollId AND x.gameId = p.gameId AND x.playerId = p.playerId
), l AS (
  UNPIVOT (SELECT gameId, playerId, pollId,
             CAST(min AS DOUBLE) AS min, CAST(pts AS DOUBLE) AS pts, CAST(fgm AS DOUBLE) AS fgm, CAST(fga AS DOUBLE) AS fga,
             CAST(fg3M AS DOUBLE) AS fg3M, CAST(fg3A AS DOUBLE) AS fg3A, CAST(ftm AS DOUBLE) AS ftm, CAST(fta AS DOUBLE) AS fta,
             CAST(oreb AS DOUBLE) AS oreb, CAST(dreb AS DOUBLE) AS dreb, CAST(reb AS DOUBLE) AS reb, CAST(ast AS DOUBLE) AS ast,
             CAST(tov AS DOUBLE) AS tov, CAST(stl AS DOUBLE) AS stl, CAST(blk AS DOUBLE) AS blk, CAST(blka AS DOUBLE) AS blka,
             CAST(pf AS DOUBLE) AS pf, CAST(pfd AS DOUBLE) AS pfd, CAST(poss AS DOUBLE) AS poss FROM v)
  ON min, pts, fgm, fga, fg3M, fg3A, ftm, fta, oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, poss
  INTO NAME stat VALUE value
)
SELECT gameId, playerId, stat, arg_min(value, pollId) AS firstValue, arg_max(value, pollId) AS lastValue,
  count(DISTINCT value) AS versions
FROM l GROUP BY gameId, playerId, stat HAVING count(DISTINCT value) >= 2
