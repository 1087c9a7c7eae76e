-- Profit and return of one unit on every priced side, per league, season, market, side and role.
WITH sides AS (
  SELECT e.leagueSlug, s.season, g.teamType, g.spreadLine, g.spreadGrade, g.moneylineWin, g.oddsMoneyline, o.oddsSpread
  FROM graded_lines g
  JOIN ingest_odds o USING (eventId, teamType)
  JOIN book_events_current e ON e.eventId = g.eventId
  JOIN game_seasons s ON s.gameId = g.gameId
), bets AS (
  SELECT leagueSlug, season, 'spread' AS market, teamType, spreadLine AS line, oddsSpread AS price,
         CASE spreadGrade WHEN 'cover' THEN 'won' WHEN 'push' THEN 'pushed' WHEN 'miss' THEN 'lost' END AS outcome
  FROM sides
  UNION ALL
  SELECT leagueSlug, season, 'moneyline', teamType, oddsMoneyline, oddsMoneyline,
         CASE WHEN moneylineWin THEN 'won' WHEN NOT moneylineWin THEN 'lost' END
  FROM sides
), settled AS (
  SELECT *, CASE outcome WHEN 'pushed' THEN 0 WHEN 'lost' THEN -1 ELSE IF(price > 0, price / 100, 100 / abs(price)) END AS result
  FROM bets WHERE outcome IS NOT NULL AND price IS NOT NULL AND price <> 0
)
SELECT leagueSlug, season, market, teamType,
       CASE WHEN line < 0 THEN 'favourite' WHEN line > 0 THEN 'underdog' ELSE 'even' END AS role,
       count(*) AS bets, count(*) FILTER (outcome = 'won') AS wins, count(*) FILTER (outcome = 'pushed') AS pushes,
       round(sum(result), 6) AS profit, round(sum(result) / count(*), 6) AS roi
FROM settled
GROUP BY ALL
