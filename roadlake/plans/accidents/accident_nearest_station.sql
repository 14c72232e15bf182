WITH near AS (
    SELECT num_acc, station_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - y) / 2) ** 2
               + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longitude - x) / 2) ** 2
           ))) AS distance_km
    FROM accident_facts a
    JOIN station_days s ON latitude BETWEEN y - 0.25 AND y + 0.25
    WHERE a.is_placed AND s.is_placed AND is_latest AND distance_km <= 25
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY num_acc) + 1e-6
), nearest AS (
    SELECT * FROM near QUALIFY station_id = min(station_id) OVER (PARTITION BY num_acc)
)
SELECT num_acc, station_id, distance_km, price AS e10_price
FROM (SELECT num_acc FROM accident_facts WHERE is_placed)
LEFT JOIN nearest USING (num_acc)
LEFT JOIN (SELECT * FROM station_quotes WHERE is_latest AND fuel = 'E10') USING (station_id)
