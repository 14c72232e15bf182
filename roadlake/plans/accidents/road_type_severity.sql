SELECT catr AS road_class, vma AS speed_limit, surf AS surface,
       count(DISTINCT num_acc) AS accidents,
       count(DISTINCT num_acc) FILTER (grav IN (2, 3)) AS serious_accidents,
       count(DISTINCT num_acc) FILTER (grav = 2) AS fatal_accidents,
       serious_accidents / count(DISTINCT num_acc) AS serious_rate
FROM road_places LEFT JOIN road_users USING (num_acc)
WHERE num_acc IN (SELECT num_acc FROM typed_vehicles WHERE is_two_wheeler)
GROUP BY catr, vma, surf
