SELECT coalesce(vehicle.category, -1) AS category, coalesce(is_two_wheeler, false) AS two_wheeler,
       count(*) AS pedestrians, count(*) FILTER (grav = 2) AS killed,
       count(*) FILTER (grav = 3) AS hospitalised, avg((grav IN (2, 3))::INTEGER) AS serious_rate
FROM (SELECT DISTINCT * FROM road_users)
LEFT JOIN (SELECT DISTINCT * FROM typed_vehicles) AS vehicle USING (id_vehicule)
WHERE catu = 3 AND grav BETWEEN 1 AND 4
GROUP BY ALL
