WITH timed AS (
    SELECT num_acc, dep, (accident_day + try_cast(hrmn AS TIME)) AT TIME ZONE 'UTC' AS accident_time
    FROM accident_facts
    WHERE regexp_full_match(hrmn, '([01][0-9]|2[0-3]):[0-5][0-9]')
)
SELECT num_acc, accident_time, message_id, event_time, severity
FROM valid_alerts
JOIN town_departments ON town = lower(trim(city, ' '))
JOIN timed
    ON dep = department AND event_time BETWEEN accident_time AND accident_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY event_time, message_id) = 1
