-- Possessions per game and team.
SELECT pollId, rowPos, gameId, teamId, poss FROM decoded_log_rows WHERE feed = 'team_advanced'
