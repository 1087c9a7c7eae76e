-- Not-started events of usable polls as stored rows, with the fixed five-hour shift and aliased codes.
SELECT p.pollId, (u.pos - 1)::INTEGER AS eventPos,
  TRY_CAST(u.e ->> 'eventId' AS INTEGER) AS eventId,
  TRY_CAST(u.e ->> 'startDate' AS TIMESTAMP) - INTERVAL 5 HOUR AS startDate,
  coalesce(a.team_slug, u.e ->> 'teamShortName1') AS awayTeamSlug,
  coalesce(h.team_slug, u.e ->> 'teamShortName2') AS homeTeamSlug,
  CASE WHEN contains(u.e ->> 'nameIdentifier', ' @ ')
       THEN regexp_replace(split_part(u.e ->> 'nameIdentifier', ' @ ', 1), '^\s+|\s+$', '', 'g') END AS awayTeamName,
  CASE WHEN contains(u.e ->> 'nameIdentifier', ' @ ')
       THEN regexp_replace(split_part(u.e ->> 'nameIdentifier', ' @ ', 2), '^\s+|\s+$', '', 'g') END AS homeTeamName,
  p.leagueSlug
FROM parsed_book_polls p
CROSS JOIN unnest(json_extract(p.eg, '$.events[*]')) WITH ORDINALITY AS u(e, pos)
LEFT JOIN alias_lookup a ON a.league_slug = p.leagueSlug AND a.dk_slug = (u.e ->> 'teamShortName1')
LEFT JOIN alias_lookup h ON h.league_slug = p.leagueSlug AND h.dk_slug = (u.e ->> 'teamShortName2')
WHERE p.reason IS NULL AND (u.e -> 'eventStatus' ->> 'state') = 'NOT_STARTED'
