-- Games whose tip-off time took two or more values across schedule responses.
WITH v AS (
  SELECT g.gameId, g.pollId, arg_max(g.gameEt, g.gamePos) AS gameEt
  FROM scoreboard_games g ANTI JOIN validate_games x ON x.pollId = g.pollId AND x.gamePos = g.gamePos
  GROUP BY g.gameId, g.pollId
), s AS (
  SELECT *, lag(gameEt) OVER (PARTITION BY gameId ORDER BY pollId) AS prev FROM v
)
SELECT gameId, arg_min(gameEt, pollId) AS firstEt, arg_max(gameEt, pollId) AS lastEt,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> gameEt) AS changes
FROM s GROUP BY gameId HAVING count(DISTINCT gameEt) >= 2
