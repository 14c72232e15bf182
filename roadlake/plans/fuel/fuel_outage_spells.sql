WITH offered AS (
    SELECT station_id, fuel, snapshot_day, price,
           count(price) OVER so_far AS quotes_so_far,
           last_value(price IGNORE NULLS) OVER so_far AS price_before,
           min(snapshot_day) FILTER (price IS NOT NULL)
               OVER (so_far ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS restored_day
    FROM (SELECT station_id, snapshot_day FROM station_days)
    JOIN (SELECT DISTINCT station_id, fuel FROM station_quotes) USING (station_id)
    LEFT JOIN station_quotes USING (station_id, fuel, snapshot_day)
    WINDOW so_far AS (PARTITION BY station_id, fuel ORDER BY snapshot_day)
)
SELECT station_id, fuel, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day,
       count(*) AS snapshots, price_before, restored_day
FROM offered
WHERE price IS NULL AND quotes_so_far > 0
GROUP BY station_id, fuel, quotes_so_far, price_before, restored_day
