SELECT snapshot_day, department, fuel,
       (row_number() OVER (market ORDER BY price, station_id))::INTEGER AS price_rank,
       station_id, ville, price, avg(price) OVER market AS department_avg_price
FROM station_quotes
WHERE department IS NOT NULL
WINDOW market AS (PARTITION BY snapshot_day, department, fuel)
QUALIFY price_rank <= 3
