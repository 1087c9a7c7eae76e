-- Per usable poll, one wide row per event side: first moneyline and spread price of the side, the line of
-- its first spread outcome, and the line of the event's first Over outcome.
WITH homes AS (
  SELECT pollId, eventId, arg_min(homeTeamName, eventPos) AS home
  FROM book_event_rows
  WHERE homeTeamName IS NOT NULL AND eventId IS NOT NULL
  GROUP BY pollId, eventId
), o AS (
  SELECT m.*,
    CASE WHEN m.oddType = 'Total' THEN NULL WHEN m.label = h.home THEN 'Home' ELSE 'Away' END AS teamType,
    m.offerPos::BIGINT * 4294967296 + m.outcomePos AS pos
  FROM market_outcomes m JOIN homes h USING (pollId, eventId)
), sides AS (
  SELECT pollId, eventId, teamType,
    arg_min(price, pos) FILTER (WHERE oddType = 'Moneyline' AND price IS NOT NULL) AS oddsMoneyline,
    arg_min(price, pos) FILTER (WHERE oddType = 'Spread' AND price IS NOT NULL) AS oddsSpread,
    arg_min_null(line, pos) FILTER (WHERE oddType = 'Spread') AS spreadLine
  FROM o WHERE teamType IS NOT NULL
  GROUP BY pollId, eventId, teamType
), totals AS (
  SELECT pollId, eventId, arg_min_null(line, pos) FILTER (WHERE oddType = 'Total' AND label = 'Over') AS totalPointsLine
  FROM o GROUP BY pollId, eventId
)
SELECT s.pollId, s.eventId, s.teamType, s.oddsMoneyline, s.oddsSpread, s.spreadLine, t.totalPointsLine
FROM sides s JOIN totals t USING (pollId, eventId)
WHERE s.oddsMoneyline IS NOT NULL OR s.oddsSpread IS NOT NULL
