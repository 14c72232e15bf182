WITH used AS (
    SELECT * FROM station_quotes WHERE is_latest AND is_placed
), near AS (
    SELECT a.station_id, a.fuel, b.price AS other_price,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2
           ))) AS km
    FROM used a
    JOIN used b ON a.fuel = b.fuel AND a.station_id <> b.station_id
    WHERE km <= 10
    QUALIFY row_number()
        OVER (PARTITION BY a.station_id, a.fuel ORDER BY round(km, 9), b.station_id) <= 5
)
SELECT station_id, fuel, price, count(other_price) AS neighbours,
       count(*) FILTER (other_price < price) AS cheaper_neighbours,
       avg(other_price) AS neighbour_avg_price
FROM used LEFT JOIN near USING (station_id, fuel)
GROUP BY ALL
