-- One row per selected offer group of each usable poll.
SELECT p.pollId, (o.pos - 1)::INTEGER AS offerPos,
  TRY_CAST(o.g -> 0 ->> 'eventId' AS INTEGER) AS eventId,
  json_array_length(o.g)::INTEGER AS markets,
  json_extract_string(o.g, '$[*].label') AS labels
FROM parsed_book_polls p
CROSS JOIN unnest(json_extract(p.offers, '$[*]')) WITH ORDINALITY AS o(g, pos)
WHERE p.reason IS NULL
