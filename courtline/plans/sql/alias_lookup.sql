-- Alias keys with exactly one distinct stats code.
SELECT league_slug, dk_slug, min(team_slug) AS team_slug
FROM slug_aliases
GROUP BY league_slug, dk_slug
HAVING count(DISTINCT team_slug) = 1
