-- Listed games of usable schedule responses, with the response's league.
SELECT p.pollId, (u.pos - 1)::INTEGER AS gamePos,
  u.g ->> 'gameId' AS gameId,
  TRY_CAST(u.g ->> 'gameEt' AS TIMESTAMP) AS gameEt,
  CASE WHEN regexp_matches(u.g -> 'awayTeam' ->> 'teamId', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trunc(TRY_CAST(u.g -> 'awayTeam' ->> 'teamId' AS DOUBLE)) AS INTEGER) END AS awayTeamId,
  u.g -> 'awayTeam' ->> 'teamTricode' AS awayTeamSlug,
  (u.g -> 'awayTeam' ->> 'teamTricode') || ' ' || (u.g -> 'awayTeam' ->> 'teamName') AS awayTeamName,
  CASE WHEN regexp_matches(u.g -> 'homeTeam' ->> 'teamId', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trunc(TRY_CAST(u.g -> 'homeTeam' ->> 'teamId' AS DOUBLE)) AS INTEGER) END AS homeTeamId,
  u.g -> 'homeTeam' ->> 'teamTricode' AS homeTeamSlug,
  (u.g -> 'homeTeam' ->> 'teamTricode') || ' ' || (u.g -> 'homeTeam' ->> 'teamName') AS homeTeamName,
  p.leagueSlug
FROM parsed_scoreboard_polls p
CROSS JOIN unnest(json_extract(p.games, '$[*]')) WITH ORDINALITY AS u(g, pos)
WHERE p.reason IS NULL
