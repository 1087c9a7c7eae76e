-- Spread covers, pushes and misses per team, and the cover share without pushes.
SELECT teamId, count(*) FILTER (WHERE spreadGrade = 'cover') AS covers, count(*) FILTER (WHERE spreadGrade = 'push') AS pushes,
  count(*) FILTER (WHERE spreadGrade = 'miss') AS misses,
  CAST(count(*) FILTER (WHERE spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE spreadGrade IN ('cover', 'miss')), 0) AS beatPct
FROM graded_lines GROUP BY teamId
