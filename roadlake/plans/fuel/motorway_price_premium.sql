SELECT fuel, date_trunc('month', snapshot_day)::DATE AS month_start, count(*) AS motorway_quotes,
       avg(price) AS motorway_price, avg(local_price) AS road_price,
       avg(price - local_price) AS premium
FROM (
    SELECT *, avg(price) FILTER (pop = 'R') OVER (PARTITION BY fuel, snapshot_day, department)
               AS local_price
    FROM station_quotes
    WHERE department IS NOT NULL AND price BETWEEN 0.5 AND 4
)
WHERE pop = 'A' AND local_price IS NOT NULL
GROUP BY ALL
