WITH checks (check_name, rows_checked, rows_failed) AS (
    SELECT 'accident_repeated', count(*), count(*) - count(DISTINCT num_acc) FROM accidents
    UNION ALL
    SELECT 'vehicle_repeated', count(*), count(*) - count(DISTINCT id_vehicule) FROM vehicles
    UNION ALL
    SELECT 'user_repeated', count(*), count(*) - count(DISTINCT id_usager) FROM road_users
    UNION ALL
    SELECT 'accident_without_vehicle', count(*),
           count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM vehicles)) FROM accidents
    UNION ALL
    SELECT 'accident_without_place', count(*),
           count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM road_places)) FROM accidents
    UNION ALL
    SELECT 'vehicle_without_accident', count(*),
           count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) FROM vehicles
    UNION ALL
    SELECT 'user_without_accident', count(*),
           count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) FROM road_users
    UNION ALL
    SELECT 'place_without_accident', count(*),
           count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) FROM road_places
    UNION ALL
    SELECT 'user_without_vehicle', count(*),
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM vehicles v WHERE v.id_vehicule = u.id_vehicule AND v.num_acc = u.num_acc
           ))
    FROM road_users u
)
SELECT *, rows_failed = 0 AS passed FROM checks
