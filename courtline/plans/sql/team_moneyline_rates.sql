-- Outright wins per team when a moneyline was posted, split by favourite and underdog.
SELECT teamId, count(*) FILTER (WHERE moneylineWin) AS wins, count(*) FILTER (WHERE NOT moneylineWin) AS losses,
  CAST(count(*) FILTER (WHERE moneylineWin) AS DOUBLE) / count(moneylineWin) AS winPct,
  count(*) FILTER (WHERE oddsMoneyline < 0 AND moneylineWin) AS favWins,
  count(*) FILTER (WHERE oddsMoneyline < 0 AND moneylineWin IS NOT NULL) AS favGames,
  count(*) FILTER (WHERE oddsMoneyline > 0 AND moneylineWin) AS dogWins,
  count(*) FILTER (WHERE oddsMoneyline > 0 AND moneylineWin IS NOT NULL) AS dogGames
FROM graded_lines GROUP BY teamId HAVING count(moneylineWin) > 0
