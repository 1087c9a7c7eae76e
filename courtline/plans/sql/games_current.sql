-- Current schedule: valid rows, every column from the greatest (pollId, gamePos) of each game.
SELECT g.gameId, g.gameEt, g.awayTeamId, g.awayTeamSlug, g.awayTeamName, g.homeTeamId, g.homeTeamSlug, g.homeTeamName, g.pollId
FROM scoreboard_games g
ANTI JOIN validate_games v ON v.pollId = g.pollId AND v.gamePos = g.gamePos
QUALIFY row_number() OVER (PARTITION BY g.gameId ORDER BY g.pollId DESC, g.gamePos DESC) = 1
