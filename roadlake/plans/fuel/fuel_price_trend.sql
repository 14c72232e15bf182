SELECT department, fuel, snapshot_day, count(*) AS stations, min(price) AS min_price,
       median(price) AS median_price, avg(price) AS avg_price, max(price) AS max_price,
       any_value(recent) AS avg_28d
FROM (
    SELECT *, avg(price) OVER (PARTITION BY department, fuel ORDER BY snapshot_day
                               RANGE INTERVAL 27 DAYS PRECEDING) AS recent
    FROM station_quotes
    WHERE department IS NOT NULL
)
GROUP BY ALL
