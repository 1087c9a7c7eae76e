-- Distinct game-log responses: first result set's headers and rows, and rejection reason.
SELECT pollId, feed, dateFrom, dateTo, headers, row_set,
  CASE WHEN httpStatus <> 200 THEN 'http_status'
       WHEN payload IS NULL THEN 'null_payload'
       WHEN doc IS NULL THEN 'unparsable'
       WHEN rs0 IS NULL OR headers IS NULL OR row_set IS NULL THEN 'no_result_set'
       WHEN NOT list_has_all(headers, needed) THEN 'missing_header'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN json_type(rs0, '$.headers') = 'ARRAY' THEN json_extract_string(rs0, '$.headers[*]') END AS headers,
    CASE WHEN json_type(rs0, '$.rowSet') = 'ARRAY' THEN json_extract(rs0, '$.rowSet') END AS row_set,
    CASE feed
      WHEN 'team_base' THEN ['GAME_ID', 'TEAM_ID', 'WL', 'MIN', 'PTS', 'FGM', 'FGA', 'FG3M', 'FG3A', 'FTM', 'FTA',
                             'OREB', 'DREB', 'REB', 'AST', 'TOV', 'STL', 'BLK', 'BLKA', 'PF', 'PFD']
      WHEN 'player_base' THEN ['GAME_ID', 'TEAM_ID', 'WL', 'MIN', 'PTS', 'FGM', 'FGA', 'FG3M', 'FG3A', 'FTM', 'FTA',
                               'OREB', 'DREB', 'REB', 'AST', 'TOV', 'STL', 'BLK', 'BLKA', 'PF', 'PFD', 'PLAYER_ID']
      WHEN 'team_advanced' THEN ['GAME_ID', 'TEAM_ID', 'POSS']
      WHEN 'player_advanced' THEN ['GAME_ID', 'TEAM_ID', 'POSS', 'PLAYER_ID']
    END AS needed
  FROM (
    SELECT *, CASE WHEN json_type(doc, '$.resultSets[0]') = 'OBJECT' THEN json_extract(doc, '$.resultSets[0]') END AS rs0
    FROM (
      SELECT pollId, feed, dateFrom, dateTo, httpStatus, payload,
        CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS doc
      FROM (SELECT DISTINCT pollId, feed, dateFrom, dateTo, httpStatus, payload FROM log_polls)
    )
  )
)
