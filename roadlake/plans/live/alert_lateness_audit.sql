WITH ordered AS (
    SELECT *, greatest(0, max(epoch_us(event_time)) OVER arrival - epoch_us(event_time)) AS disorder
    FROM valid_alerts
    WINDOW arrival AS (PARTITION BY topic_partition ORDER BY received_at, message_id)
)
SELECT topic_partition, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*) AS alerts,
       count(*) FILTER (disorder > 0) AS out_of_order,
       count(*) FILTER (disorder > 600000000) AS beyond_10_minutes,
       count(*) FILTER (received_at < event_time) AS ahead_of_clock, max(disorder) AS max_disorder_us
FROM ordered
GROUP BY ALL
