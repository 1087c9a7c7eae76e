-- Outcomes of each offer group's first Spread, Moneyline and Total market, each market kept only
-- when some outcome carries its required field (line, or the price for a moneyline).
SELECT pollId, offerPos, eventId, oddType, (x.pos - 1)::INTEGER AS outcomePos,
  x.oc ->> 'label' AS label,
  x.oc ->> 'oddsAmerican' AS oddsAmerican,
  CASE WHEN regexp_matches(x.oc ->> 'oddsAmerican', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(x.oc ->> 'oddsAmerican' AS DOUBLE) END AS price,
  CASE WHEN oddType <> 'Moneyline' AND regexp_matches(x.oc ->> 'line', '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(x.oc ->> 'line' AS DOUBLE) END AS line
FROM (
  SELECT p.pollId, (o.pos - 1)::INTEGER AS offerPos, TRY_CAST(o.g -> 0 ->> 'eventId' AS INTEGER) AS eventId,
    t.oddType, t.needed,
    json_extract(list_filter(json_extract(o.g, '$[*]'), lambda mk: (mk ->> 'label') = t.oddType)[1], '$.outcomes[*]') AS outs
  FROM parsed_book_polls p
  CROSS JOIN unnest(json_extract(p.offers, '$[*]')) WITH ORDINALITY AS o(g, pos)
  CROSS JOIN (VALUES ('Spread', '$.line'), ('Moneyline', '$.oddsAmerican'), ('Total', '$.line')) AS t(oddType, needed)
  WHERE p.reason IS NULL
) m
CROSS JOIN unnest(m.outs) WITH ORDINALITY AS x(oc, pos)
WHERE len(list_filter(m.outs, lambda q: coalesce(json_type(q, m.needed) <> 'NULL', false))) > 0
