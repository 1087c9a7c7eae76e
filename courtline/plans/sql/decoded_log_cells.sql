-- Every row of usable game-log responses as text cells looked up by header name.
SELECT p.pollId, p.feed, (u.pos - 1)::INTEGER AS rowPos,
  u.r ->> (list_position(p.headers, 'GAME_ID') - 1) AS GAME_ID,
  u.r ->> (list_position(p.headers, 'TEAM_ID') - 1) AS TEAM_ID,
  u.r ->> (list_position(p.headers, 'PLAYER_ID') - 1) AS PLAYER_ID,
  u.r ->> (list_position(p.headers, 'WL') - 1) AS WL,
  u.r ->> (list_position(p.headers, 'MIN') - 1) AS MIN,
  u.r ->> (list_position(p.headers, 'PTS') - 1) AS PTS,
  u.r ->> (list_position(p.headers, 'FGM') - 1) AS FGM,
  u.r ->> (list_position(p.headers, 'FGA') - 1) AS FGA,
  u.r ->> (list_position(p.headers, 'FG3M') - 1) AS FG3M,
  u.r ->> (list_position(p.headers, 'FG3A') - 1) AS FG3A,
  u.r ->> (list_position(p.headers, 'FTM') - 1) AS FTM,
  u.r ->> (list_position(p.headers, 'FTA') - 1) AS FTA,
  u.r ->> (list_position(p.headers, 'OREB') - 1) AS OREB,
  u.r ->> (list_position(p.headers, 'DREB') - 1) AS DREB,
  u.r ->> (list_position(p.headers, 'REB') - 1) AS REB,
  u.r ->> (list_position(p.headers, 'AST') - 1) AS AST,
  u.r ->> (list_position(p.headers, 'TOV') - 1) AS TOV,
  u.r ->> (list_position(p.headers, 'STL') - 1) AS STL,
  u.r ->> (list_position(p.headers, 'BLK') - 1) AS BLK,
  u.r ->> (list_position(p.headers, 'BLKA') - 1) AS BLKA,
  u.r ->> (list_position(p.headers, 'PF') - 1) AS PF,
  u.r ->> (list_position(p.headers, 'PFD') - 1) AS PFD,
  u.r ->> (list_position(p.headers, 'POSS') - 1) AS POSS
FROM parsed_log_polls p
CROSS JOIN unnest(json_extract(p.row_set, '$[*]')) WITH ORDINALITY AS u(r, pos)
WHERE p.reason IS NULL
