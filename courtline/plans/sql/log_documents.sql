-- One row per distinct game-log response: usable flag, reason, number of rows.
SELECT pollId, feed, dateFrom, dateTo, reason IS NULL AS usable, reason, json_array_length(row_set)::INTEGER AS rows
FROM parsed_log_polls
