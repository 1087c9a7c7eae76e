-- Distinct schedule responses with their games list and rejection reason.
SELECT pollId, leagueSlug, gameDate, games,
  CASE WHEN httpStatus <> 200 THEN 'http_status'
       WHEN payload IS NULL THEN 'null_payload'
       WHEN doc IS NULL THEN 'unparsable'
       WHEN games IS NULL THEN 'no_games'
  END AS reason
FROM (
  SELECT *, CASE WHEN json_type(doc, '$.scoreboard.games') = 'ARRAY' THEN json_extract(doc, '$.scoreboard.games') END AS games
  FROM (
    SELECT pollId, leagueSlug, gameDate, httpStatus, payload,
      CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT DISTINCT pollId, leagueSlug, gameDate, httpStatus, payload FROM scoreboard_polls)
  )
)
