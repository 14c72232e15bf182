SELECT city, max(event_time) AS last_event_time,
       last(severity ORDER BY event_time, message_id) AS last_severity,
       last(message_id ORDER BY event_time, message_id) AS last_message_id,
       count(*) AS alerts, avg(severity) AS avg_severity,
       max(event_time) FILTER (severity >= 4) AS last_severe_time
FROM valid_alerts
GROUP BY city
