SELECT city, event_time AS started_at, lead(event_time, 2) OVER in_time AS ended_at,
       severity AS from_severity, lead(severity, 2) OVER in_time AS to_severity
FROM (SELECT city, event_time, max(severity) AS severity FROM valid_alerts GROUP BY ALL)
WINDOW in_time AS (PARTITION BY city ORDER BY event_time)
QUALIFY from_severity < lead(severity) OVER in_time AND lead(severity) OVER in_time < to_severity
    AND ended_at <= started_at + INTERVAL 15 MINUTES
