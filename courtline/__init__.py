"""courtline: sportsbook lines and basketball box scores as Spark DataFrame jobs.

Landed JSON responses of a sportsbook feed and a stats feed are decoded into
typed tables of events, odds, games and team and player logs, kept current with
keyed merges in batch or Structured Streaming, linked by date and team, and
used to measure how often teams beat the line with and without each player.
"""

__version__ = "0.1.0"
