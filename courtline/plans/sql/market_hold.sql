-- Per event with a moneyline on both sides: implied probabilities, the book's margin and fair probabilities.
WITH prices AS (
  SELECT eventId,
    max(oddsMoneyline) FILTER (WHERE teamType = 'Away') AS awayMoneyline,
    max(oddsMoneyline) FILTER (WHERE teamType = 'Home') AS homeMoneyline
  FROM ingest_odds WHERE oddsMoneyline IS NOT NULL GROUP BY eventId
), implied AS (
  SELECT eventId, awayMoneyline, homeMoneyline,
    CASE WHEN awayMoneyline < 0 THEN -awayMoneyline / (-awayMoneyline + 100.0)
         WHEN awayMoneyline > 0 THEN 100.0 / (awayMoneyline + 100.0) END AS awayImplied,
    CASE WHEN homeMoneyline < 0 THEN -homeMoneyline / (-homeMoneyline + 100.0)
         WHEN homeMoneyline > 0 THEN 100.0 / (homeMoneyline + 100.0) END AS homeImplied
  FROM prices
)
SELECT eventId, awayMoneyline, homeMoneyline, awayImplied, homeImplied,
  awayImplied + homeImplied - 1 AS overround,
  awayImplied / (awayImplied + homeImplied) AS awayFair,
  homeImplied / (awayImplied + homeImplied) AS homeFair
FROM implied WHERE awayImplied IS NOT NULL AND homeImplied IS NOT NULL
