-- Season label of each current game: September on starts a season.
SELECT gameId, CAST(gameEt AS DATE) AS gameDate,
  CASE WHEN month(gameEt) >= 9 THEN year(gameEt) ELSE year(gameEt) - 1 END || '-' ||
  lpad(CAST((CASE WHEN month(gameEt) >= 9 THEN year(gameEt) ELSE year(gameEt) - 1 END + 1) % 100 AS VARCHAR), 2, '0') AS season
FROM games_current
