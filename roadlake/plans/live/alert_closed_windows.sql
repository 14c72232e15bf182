WITH on_time AS (
    SELECT city, event_time, severity,
           make_timestamptz((epoch_us(event_time) // 300000000 - unnest([0, 1, 2])) * 300000000)
               AS window_start
    FROM valid_alerts
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 10 MINUTES
)
SELECT city, window_start, count(*) AS alerts, avg(severity) AS avg_severity,
       max(severity) AS max_severity
FROM on_time
WHERE window_start + INTERVAL 25 MINUTES <= (SELECT max(event_time) FROM on_time)
GROUP BY ALL
