-- Distinct sportsbook responses: decoded event group, selected game-line offers and rejection reason.
SELECT pollId, polledAt, leagueSlug, eg, offers,
  CASE WHEN httpStatus <> 200 THEN 'http_status'
       WHEN payload IS NULL THEN 'null_payload'
       WHEN doc IS NULL THEN 'unparsable'
       WHEN eg IS NULL OR json_type(eg) <> 'OBJECT' THEN 'no_event_group'
       WHEN coalesce(json_array_length(offers), 0) = 0 THEN 'no_offers'
       WHEN first_ns IS NOT NULL AND NOT coalesce(contains(first_ns ->> 'nameIdentifier', '@'), false) THEN 'matchup_guard'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN json_type(sub, '$.offerSubcategory.offers') = 'ARRAY' THEN json_extract(sub, '$.offerSubcategory.offers') END AS offers,
    CASE WHEN json_type(eg) = 'OBJECT'
         THEN list_filter(json_extract(eg, '$.events[*]'), lambda e: (e -> 'eventStatus' ->> 'state') = 'NOT_STARTED')[1] END AS first_ns
  FROM (
    SELECT *, list_filter(json_extract(cat, '$.offerSubcategoryDescriptors[*]'),
                          lambda d: TRY_CAST(d ->> 'subcategoryId' AS DOUBLE) = 4511)[1] AS sub
    FROM (
      SELECT *, json_extract(doc, '$.eventGroup') AS eg,
        list_filter(json_extract(doc, '$.eventGroup.offerCategories[*]'), lambda c: (c ->> 'name') = 'Game Lines')[1] AS cat
      FROM (
        SELECT pollId, polledAt, leagueSlug, httpStatus, payload,
          CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS doc
        FROM (SELECT DISTINCT pollId, polledAt, leagueSlug, httpStatus, payload FROM book_polls)
      )
    )
  )
)
