WITH prices AS (
    SELECT department, avg(price) AS avg_fuel_price FROM price_entries WHERE is_latest GROUP BY ALL
)
SELECT department, (event_time AT TIME ZONE 'UTC')::DATE AS alert_day, count(*) AS alerts,
       max(severity) AS max_severity, avg_fuel_price
FROM valid_alerts
LEFT JOIN town_departments ON town = lower(trim(city, ' '))
LEFT JOIN prices USING (department)
GROUP BY ALL
