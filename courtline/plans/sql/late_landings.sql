-- Responses that landed after a later poll of the same source and league had landed (brute force).
WITH r AS (
  SELECT source, pollId, min(leagueSlug) AS leagueSlug, min(polledAt) AS polledAt, min(landedAt) AS landedAt FROM (
    SELECT 'book' AS source, pollId, leagueSlug, polledAt, landedAt FROM book_polls
    UNION ALL SELECT 'scoreboard', pollId, leagueSlug, polledAt, landedAt FROM scoreboard_polls
    UNION ALL SELECT feed, pollId, leagueSlug, polledAt, landedAt FROM log_polls
  ) GROUP BY source, pollId
)
SELECT r.source, r.pollId, r.leagueSlug, r.polledAt, r.landedAt,
  CAST(epoch_us(r.landedAt) - epoch_us(r.polledAt) AS DOUBLE) / 1000000 AS delaySeconds
FROM r
WHERE EXISTS (SELECT 1 FROM r o WHERE o.source = r.source AND o.leagueSlug = r.leagueSlug
              AND o.pollId > r.pollId AND o.landedAt < r.landedAt)
