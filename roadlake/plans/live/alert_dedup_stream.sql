-- Any carrier's id would do. Read in one batch, the stream keeps the smallest.
SELECT event_time, city, severity, min(message_id) AS message_id FROM valid_alerts GROUP BY ALL
