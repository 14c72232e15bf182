WITH machines AS (
    SELECT num_acc, id_vehicule, category, count(DISTINCT id_usager) AS users
    FROM typed_vehicles LEFT JOIN road_users USING (num_acc, id_vehicule)
    GROUP BY ALL
), named_roads AS (
    SELECT DISTINCT num_acc, upper(trim(voie, ' ')) AS road FROM road_places WHERE road <> ''
)
SELECT num_acc, dep AS department, mois AS month, atm AS weather,
       (SELECT list({id_vehicule: id_vehicule, category: category, users: users} ORDER BY id_vehicule)
        FROM machines m WHERE m.num_acc = a.num_acc) AS vehicles,
       coalesce((SELECT list(road ORDER BY road) FROM named_roads r WHERE r.num_acc = a.num_acc), [])
           AS roads,
       (SELECT count(DISTINCT id_usager) FROM road_users u WHERE u.num_acc = a.num_acc AND grav = 2)
           AS killed
FROM accident_facts a
WHERE has_two_wheeler
