WITH machines AS (
    SELECT DISTINCT id_vehicule, num_acc, coalesce(category, -1) AS category, is_two_wheeler,
           EXISTS (SELECT 1 FROM road_users u
                   WHERE u.id_vehicule = v.id_vehicule AND catu IN (1, 2) AND grav IN (2, 3)) AS hurt
    FROM typed_vehicles v
)
SELECT a.category, b.category AS partner_category, count(*) AS pairs,
       count(DISTINCT a.num_acc) AS accidents, count(*) FILTER (a.hurt) AS serious_pairs
FROM machines a JOIN machines b ON a.num_acc = b.num_acc AND a.id_vehicule <> b.id_vehicule
WHERE a.is_two_wheeler
GROUP BY ALL
