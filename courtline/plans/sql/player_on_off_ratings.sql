-- Team net rating per 100 possessions with and without each rostered player, over rated games.
WITH sides AS (
  SELECT gameId, homeTeamId AS teamId, awayTeamId AS oppId FROM games_current WHERE homeTeamId IS NOT NULL
  UNION ALL
  SELECT gameId, awayTeamId, homeTeamId FROM games_current WHERE awayTeamId IS NOT NULL
), rated AS (
  SELECT s.teamId, gs.season, s.gameId, t.pts, o.pts AS oppPts, t.poss, o.poss AS oppPoss
  FROM sides s
  JOIN game_seasons gs ON gs.gameId = s.gameId
  JOIN team_logs_current t ON t.gameId = s.gameId AND t.teamId = s.teamId
  JOIN team_logs_current o ON o.gameId = s.gameId AND o.teamId = s.oppId
  WHERE t.pts IS NOT NULL AND o.pts IS NOT NULL AND t.poss IS NOT NULL AND o.poss IS NOT NULL
), roster AS (
  SELECT DISTINCT p.teamId, gs.season, p.playerId
  FROM ingest_stats p JOIN game_seasons gs ON gs.gameId = p.gameId
), played AS (
  SELECT DISTINCT p.teamId, p.gameId, p.playerId
  FROM ingest_stats p JOIN game_seasons gs ON gs.gameId = p.gameId WHERE p.min > 0
), grid AS (
  SELECT r.teamId, r.playerId, g.pts, g.oppPts, g.poss, g.oppPoss, pl.playerId IS NOT NULL AS isOn
  FROM roster r JOIN rated g ON g.teamId = r.teamId AND g.season = r.season
  LEFT JOIN played pl ON pl.teamId = r.teamId AND pl.gameId = g.gameId AND pl.playerId = r.playerId
), sums AS (
  SELECT teamId, playerId,
    count(*) FILTER (WHERE isOn) AS gamesWith, count(*) FILTER (WHERE NOT isOn) AS gamesWithout,
    coalesce(sum(pts) FILTER (WHERE isOn), 0) AS wp, coalesce(sum(oppPts) FILTER (WHERE isOn), 0) AS wo,
    coalesce(sum(poss) FILTER (WHERE isOn), 0) AS wps, coalesce(sum(oppPoss) FILTER (WHERE isOn), 0) AS wops,
    coalesce(sum(pts) FILTER (WHERE NOT isOn), 0) AS op, coalesce(sum(oppPts) FILTER (WHERE NOT isOn), 0) AS oo,
    coalesce(sum(poss) FILTER (WHERE NOT isOn), 0) AS ops, coalesce(sum(oppPoss) FILTER (WHERE NOT isOn), 0) AS oops
  FROM grid GROUP BY teamId, playerId
), nets AS (
  SELECT teamId, playerId, gamesWith, gamesWithout,
    100.0 * wp / nullif(wps, 0) - 100.0 * wo / nullif(wops, 0) AS netWith,
    100.0 * op / nullif(ops, 0) - 100.0 * oo / nullif(oops, 0) AS netWithout
  FROM sums
)
SELECT *, netWith - netWithout AS onOffDiff FROM nets
