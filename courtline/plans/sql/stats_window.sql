-- Current player logs of the last scheduled game day (the default window, as of the day after).
SELECT p.* FROM ingest_stats p
WHERE p.gameId IN (SELECT gameId FROM games_current
                   WHERE CAST(gameEt AS DATE) = (SELECT max(CAST(gameEt AS DATE)) FROM games_current))
