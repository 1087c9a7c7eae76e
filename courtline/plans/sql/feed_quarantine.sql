-- Rejected responses of both feeds (one row per distinct response) and rejected rows of the five stored tables.
SELECT 'book' AS source, pollId, CAST(NULL AS VARCHAR) AS record_key, [reason] AS reasons FROM book_documents WHERE NOT usable
UNION ALL
SELECT 'scoreboard', pollId, NULL, [reason] FROM scoreboard_documents WHERE NOT usable
UNION ALL
SELECT feed, pollId, NULL, [reason] FROM log_documents WHERE NOT usable
UNION ALL
SELECT 'book_events', pollId, coalesce(CAST(eventId AS VARCHAR), ''), reasons FROM validate_book_events
UNION ALL
SELECT 'team_odds', pollId, coalesce(CAST(eventId AS VARCHAR), '') || '|' || coalesce(teamType, ''), reasons
FROM validate_team_odds
UNION ALL
SELECT 'games', pollId, coalesce(gameId, ''), reasons FROM validate_games
UNION ALL
SELECT 'team_logs', pollId, coalesce(gameId, '') || '|' || coalesce(CAST(teamId AS VARCHAR), ''), reasons
FROM validate_team_logs
UNION ALL
SELECT 'player_logs', pollId, coalesce(gameId, '') || '|' || coalesce(CAST(playerId AS VARCHAR), ''), reasons
FROM validate_player_logs
