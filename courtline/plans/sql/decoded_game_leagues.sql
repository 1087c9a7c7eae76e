-- The league whose schedule response gave each current game.
SELECT DISTINCT g.gameId, p.leagueSlug FROM games_current g JOIN scoreboard_polls p USING (pollId)
