WITH steps AS (
    SELECT snapshot_day AS new_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS previous_day
    FROM (SELECT DISTINCT snapshot_day FROM fuel_stations)
    QUALIFY previous_day IS NOT NULL
), sides AS (
    SELECT new_day, previous_day, station_id, fuel,
           min(price) FILTER (snapshot_day = previous_day) AS old_price,
           min(price) FILTER (snapshot_day = new_day) AS new_price
    FROM steps JOIN station_quotes ON snapshot_day IN (previous_day, new_day)
    GROUP BY ALL
)
SELECT new_day AS snapshot_day, fuel, previous_day,
       count(*) FILTER (old_price IS NULL) AS added, count(*) FILTER (new_price IS NULL) AS removed,
       count(*) FILTER (new_price > old_price) AS raised,
       count(*) FILTER (new_price < old_price) AS lowered,
       count(*) FILTER (new_price = old_price) AS unchanged,
       avg(abs(new_price - old_price)) FILTER (new_price <> old_price) AS mean_move
FROM sides
GROUP BY ALL
