-- Possessions per game and player.
SELECT pollId, rowPos, gameId, playerId, teamId, poss FROM decoded_log_rows WHERE feed = 'player_advanced'
