-- Per team: spread movement from opening to closing line, and covers against each line.
WITH rows AS (
  SELECT g.teamId, g.pts - g.oppPts AS margin, o.openSpreadLine - o.closeSpreadLine AS move,
    g.pts - g.oppPts + o.openSpreadLine AS atOpen, g.pts - g.oppPts + o.closeSpreadLine AS atClose
  FROM graded_lines g JOIN opening_closing_lines o ON o.eventId = g.eventId AND o.teamType = g.teamType
  WHERE o.openSpreadLine IS NOT NULL AND o.closeSpreadLine IS NOT NULL AND g.pts IS NOT NULL AND g.oppPts IS NOT NULL
), counts AS (
  SELECT teamId, count(*) AS sides, count(*) FILTER (WHERE move > 0) AS movedToward,
    count(*) FILTER (WHERE move < 0) AS movedAway, avg(move) AS avgLineMove,
    count(*) FILTER (WHERE atOpen > 0) AS openCovers, count(*) FILTER (WHERE atOpen < 0) AS openMisses,
    count(*) FILTER (WHERE atClose > 0) AS closeCovers, count(*) FILTER (WHERE atClose < 0) AS closeMisses
  FROM rows GROUP BY teamId
)
SELECT teamId, sides, movedToward, movedAway, avgLineMove,
  openCovers, openMisses, CAST(openCovers AS DOUBLE) / nullif(openCovers + openMisses, 0) AS openBeatPct,
  closeCovers, closeMisses, CAST(closeCovers AS DOUBLE) / nullif(closeCovers + closeMisses, 0) AS closeBeatPct
FROM counts
