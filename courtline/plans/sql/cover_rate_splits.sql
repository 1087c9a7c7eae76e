-- Spread covers per team, side and role (favourite below zero, underdog above, pick at zero).
SELECT teamId, teamType,
  CASE WHEN spreadLine < 0 THEN 'favourite' WHEN spreadLine > 0 THEN 'underdog' ELSE 'pick' END AS role,
  count(*) FILTER (WHERE spreadGrade = 'cover') AS covers, count(*) FILTER (WHERE spreadGrade = 'push') AS pushes,
  count(*) FILTER (WHERE spreadGrade = 'miss') AS misses,
  CAST(count(*) FILTER (WHERE spreadGrade = 'cover') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE spreadGrade IN ('cover', 'miss')), 0) AS beatPct
FROM graded_lines WHERE spreadLine IS NOT NULL
GROUP BY teamId, teamType, role
