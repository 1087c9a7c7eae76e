-- Rows of valid per-poll odds that differ from the previous poll's row of the side, with validity times.
WITH o AS (
  SELECT t.*, d.polledAt,
    lag(struct_pack(oddsMoneyline, oddsSpread, spreadLine, totalPointsLine))
      OVER (PARTITION BY t.eventId, t.teamType ORDER BY t.pollId) AS prev
  FROM poll_team_odds t JOIN book_documents d USING (pollId)
  WHERE t.eventId IS NOT NULL AND t.teamType IS NOT NULL AND length(t.teamType) <= 4
), kept AS (
  SELECT * FROM o
  WHERE prev IS NULL
     OR prev.oddsMoneyline IS DISTINCT FROM oddsMoneyline OR prev.oddsSpread IS DISTINCT FROM oddsSpread
     OR prev.spreadLine IS DISTINCT FROM spreadLine OR prev.totalPointsLine IS DISTINCT FROM totalPointsLine
)
SELECT eventId, teamType, pollId, polledAt AS validFrom,
  lead(polledAt) OVER (PARTITION BY eventId, teamType ORDER BY pollId) AS validTo,
  oddsMoneyline, oddsSpread, spreadLine, totalPointsLine
FROM kept
