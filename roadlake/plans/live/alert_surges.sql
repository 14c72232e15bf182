WITH hourly AS (
    SELECT city, epoch_us(event_time) // 3600000000 AS slot, count(*) AS alerts
    FROM valid_alerts
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(o.alerts), 0) FROM hourly o
               WHERE o.city = h.city AND o.slot BETWEEN h.slot - 24 AND h.slot - 1) AS earlier
    FROM hourly h
)
SELECT city, make_timestamptz(slot * 3600000000) AS window_start, alerts, earlier / 24 AS baseline
FROM compared
WHERE alerts >= 5 AND alerts * 24 > 3 * earlier
