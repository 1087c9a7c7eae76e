-- Per team and season: record, and points per 100 possessions over games with both teams' points and possessions.
WITH sides AS (
  SELECT gameId, homeTeamId AS teamId, awayTeamId AS oppId FROM games_current WHERE homeTeamId IS NOT NULL
  UNION ALL
  SELECT gameId, awayTeamId, homeTeamId FROM games_current WHERE awayTeamId IS NOT NULL
), rows AS (
  SELECT s.teamId, gs.season, t.wl, t.pts, t.poss, o.pts AS oppPts, o.poss AS oppPoss,
    (t.pts IS NOT NULL AND o.pts IS NOT NULL AND t.poss IS NOT NULL AND o.poss IS NOT NULL) AS rated
  FROM sides s
  JOIN game_seasons gs ON gs.gameId = s.gameId
  JOIN team_logs_current t ON t.gameId = s.gameId AND t.teamId = s.teamId
  JOIN team_logs_current o ON o.gameId = s.gameId AND o.teamId = s.oppId
), totals AS (
  SELECT teamId, season, count(*) AS games,
    count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses,
    count(*) FILTER (WHERE rated) AS ratedGames,
    coalesce(sum(pts) FILTER (WHERE rated), 0)::BIGINT AS ptsFor,
    coalesce(sum(oppPts) FILTER (WHERE rated), 0)::BIGINT AS ptsAgainst,
    coalesce(sum(poss) FILTER (WHERE rated), 0)::BIGINT AS possessions,
    coalesce(sum(oppPoss) FILTER (WHERE rated), 0)::BIGINT AS oppPossessions
  FROM rows GROUP BY teamId, season
)
SELECT *, 100.0 * ptsFor / nullif(possessions, 0) AS offRating,
  100.0 * ptsAgainst / nullif(oppPossessions, 0) AS defRating,
  100.0 * ptsFor / nullif(possessions, 0) - 100.0 * ptsAgainst / nullif(oppPossessions, 0) AS netRating,
  (possessions + oppPossessions) / nullif(2.0 * ratedGames, 0) AS pace
FROM totals
