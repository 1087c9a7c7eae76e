-- Stored-shape game rows of usable schedule responses.
SELECT pollId, gamePos, gameId, gameEt, awayTeamId, awayTeamSlug, awayTeamName, homeTeamId, homeTeamSlug, homeTeamName
FROM decoded_scoreboard_games
