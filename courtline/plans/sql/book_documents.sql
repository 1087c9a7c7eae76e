-- One row per distinct sportsbook poll: usable flag, first rejection reason, events and game-line offer groups.
SELECT pollId, polledAt, leagueSlug, reason IS NULL AS usable, reason,
  CASE WHEN json_type(eg, '$.events') = 'ARRAY' THEN json_array_length(eg, '$.events') END::INTEGER AS events,
  coalesce(json_array_length(offers), 0)::INTEGER AS offers
FROM parsed_book_polls
