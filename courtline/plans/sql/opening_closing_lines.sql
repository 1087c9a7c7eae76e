-- First and last non-null lines and moneyline of each side across valid polls.
SELECT eventId, teamType,
  arg_min(spreadLine, pollId) FILTER (WHERE spreadLine IS NOT NULL) AS openSpreadLine,
  arg_max(spreadLine, pollId) FILTER (WHERE spreadLine IS NOT NULL) AS closeSpreadLine,
  arg_min(totalPointsLine, pollId) FILTER (WHERE totalPointsLine IS NOT NULL) AS openTotal,
  arg_max(totalPointsLine, pollId) FILTER (WHERE totalPointsLine IS NOT NULL) AS closeTotal,
  arg_min(oddsMoneyline, pollId) FILTER (WHERE oddsMoneyline IS NOT NULL) AS openMoneyline,
  arg_max(oddsMoneyline, pollId) FILTER (WHERE oddsMoneyline IS NOT NULL) AS closeMoneyline,
  count(DISTINCT pollId) AS polls
FROM poll_team_odds
WHERE eventId IS NOT NULL AND teamType IS NOT NULL AND length(teamType) <= 4
GROUP BY eventId, teamType
