WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY city ORDER BY event_time)
                           + INTERVAL 10 MINUTES AS opens
    FROM valid_alerts
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY event_time) AS incident
    FROM gaps
)
SELECT city, min(event_time) AS first_alert, max(event_time) AS last_alert, count(*) AS alerts,
       max(severity) AS max_severity
FROM numbered
GROUP BY city, incident
