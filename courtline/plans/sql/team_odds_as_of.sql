-- Odds as known at the default moment, which includes every poll: the current odds table.
SELECT * FROM ingest_odds
