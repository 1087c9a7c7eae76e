-- Overs, pushes and unders per team, and the over share without pushes.
SELECT teamId, count(*) FILTER (WHERE totalGrade = 'over') AS overs, count(*) FILTER (WHERE totalGrade = 'push') AS pushes,
  count(*) FILTER (WHERE totalGrade = 'under') AS unders,
  CAST(count(*) FILTER (WHERE totalGrade = 'over') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE totalGrade IN ('over', 'under')), 0) AS overPct
FROM graded_lines GROUP BY teamId
