-- Current per-side odds: each measure from the greatest poll in which it was non-null.
SELECT eventId, teamType,
  arg_max(oddsMoneyline, pollId) FILTER (WHERE oddsMoneyline IS NOT NULL) AS oddsMoneyline,
  arg_max(oddsSpread, pollId) FILTER (WHERE oddsSpread IS NOT NULL) AS oddsSpread,
  arg_max(spreadLine, pollId) FILTER (WHERE spreadLine IS NOT NULL) AS spreadLine,
  arg_max(totalPointsLine, pollId) FILTER (WHERE totalPointsLine IS NOT NULL) AS totalPointsLine,
  max(pollId) AS pollId
FROM poll_team_odds
WHERE eventId IS NOT NULL AND teamType IS NOT NULL AND length(teamType) <= 4
GROUP BY eventId, teamType
