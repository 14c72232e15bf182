SELECT city, make_timestamptz(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS alerts,
       max(severity) AS max_severity, count(*) FILTER (severity >= 4) AS severe_alerts
FROM valid_alerts
GROUP BY city, window_start
