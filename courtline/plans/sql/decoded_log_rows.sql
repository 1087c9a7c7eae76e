-- Typed game-log cells: ids and counts as truncated ints from numbers or numeric text.
SELECT pollId, feed, rowPos, GAME_ID AS gameId, WL AS wl,
  CASE WHEN regexp_matches(TEAM_ID, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(TEAM_ID AS DOUBLE)) AS INTEGER) END AS teamId,
  CASE WHEN regexp_matches(PLAYER_ID, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(PLAYER_ID AS DOUBLE)) AS INTEGER) END AS playerId,
  CASE WHEN regexp_matches(MIN, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(MIN AS DOUBLE) END AS min_d,
  CASE WHEN regexp_matches(TOV, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(TOV AS DOUBLE) END AS tov_d,
  CASE WHEN regexp_matches(PTS, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(PTS AS DOUBLE)) AS INTEGER) END AS pts,
  CASE WHEN regexp_matches(FGM, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FGM AS DOUBLE)) AS INTEGER) END AS fgm,
  CASE WHEN regexp_matches(FGA, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FGA AS DOUBLE)) AS INTEGER) END AS fga,
  CASE WHEN regexp_matches(FG3M, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FG3M AS DOUBLE)) AS INTEGER) END AS fg3M,
  CASE WHEN regexp_matches(FG3A, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FG3A AS DOUBLE)) AS INTEGER) END AS fg3A,
  CASE WHEN regexp_matches(FTM, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FTM AS DOUBLE)) AS INTEGER) END AS ftm,
  CASE WHEN regexp_matches(FTA, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(FTA AS DOUBLE)) AS INTEGER) END AS fta,
  CASE WHEN regexp_matches(OREB, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(OREB AS DOUBLE)) AS INTEGER) END AS oreb,
  CASE WHEN regexp_matches(DREB, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(DREB AS DOUBLE)) AS INTEGER) END AS dreb,
  CASE WHEN regexp_matches(REB, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(REB AS DOUBLE)) AS INTEGER) END AS reb,
  CASE WHEN regexp_matches(AST, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(AST AS DOUBLE)) AS INTEGER) END AS ast,
  CASE WHEN regexp_matches(STL, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(STL AS DOUBLE)) AS INTEGER) END AS stl,
  CASE WHEN regexp_matches(BLK, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(BLK AS DOUBLE)) AS INTEGER) END AS blk,
  CASE WHEN regexp_matches(BLKA, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(BLKA AS DOUBLE)) AS INTEGER) END AS blka,
  CASE WHEN regexp_matches(PF, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(PF AS DOUBLE)) AS INTEGER) END AS pf,
  CASE WHEN regexp_matches(PFD, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(PFD AS DOUBLE)) AS INTEGER) END AS pfd,
  CASE WHEN regexp_matches(POSS, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(POSS AS DOUBLE)) AS INTEGER) END AS poss
FROM decoded_log_cells
