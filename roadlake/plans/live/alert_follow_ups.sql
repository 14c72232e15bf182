SELECT a.message_id, a.city, a.event_time, count(b.message_id) AS follow_ups,
       min(b.event_time) AS first_follow_up
FROM valid_alerts a
LEFT JOIN valid_alerts b
    ON b.city = a.city AND b.event_time > a.event_time
    AND b.event_time <= a.event_time + INTERVAL 10 MINUTES
WHERE a.severity = 5
GROUP BY ALL
