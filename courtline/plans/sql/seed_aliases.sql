-- The hand-kept aliases and the four of the first installation.
SELECT DISTINCT league_slug, dk_slug, team_slug FROM (
  SELECT * FROM slug_aliases
  UNION ALL
  VALUES ('NBA', 'NY', 'NYK'), ('NBA', 'NO', 'NOP'), ('NBA', 'PHO', 'PHX'), ('NBA', 'GS', 'GSW')
)
