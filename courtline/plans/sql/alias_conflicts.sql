-- Alias keys with two or more distinct stats codes.
SELECT league_slug, dk_slug, list_sort(list(DISTINCT team_slug)) AS targets
FROM slug_aliases
GROUP BY league_slug, dk_slug
HAVING count(DISTINCT team_slug) >= 2
