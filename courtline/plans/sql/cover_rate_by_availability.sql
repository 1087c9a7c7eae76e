-- Cover rate of each team with and without each roster player, from the literal availability grid.
WITH m AS (
  SELECT g.teamId, a.playerId, a.played, g.spreadGrade
  FROM graded_lines g JOIN player_availability a ON a.teamId = g.teamId AND a.gameId = g.gameId
  WHERE g.spreadGrade IS NOT NULL
), c AS (
  SELECT teamId, playerId,
    count(*) FILTER (WHERE played) AS gamesWith, count(*) FILTER (WHERE NOT played) AS gamesWithout,
    count(*) FILTER (WHERE played AND spreadGrade = 'cover') AS coversWith,
    count(*) FILTER (WHERE played AND spreadGrade = 'miss') AS missesWith,
    count(*) FILTER (WHERE NOT played AND spreadGrade = 'cover') AS coversWithout,
    count(*) FILTER (WHERE NOT played AND spreadGrade = 'miss') AS missesWithout
  FROM m GROUP BY teamId, playerId
)
SELECT *, CAST(coversWith AS DOUBLE) / nullif(coversWith + missesWith, 0) AS pctWith,
  CAST(coversWithout AS DOUBLE) / nullif(coversWithout + missesWithout, 0) AS pctWithout,
  CAST(coversWith AS DOUBLE) / nullif(coversWith + missesWith, 0)
    - CAST(coversWithout AS DOUBLE) / nullif(coversWithout + missesWithout, 0) AS diff
FROM c
