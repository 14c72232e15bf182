WITH people AS (
    SELECT DISTINCT id_usager, category, 2023 - an_nais::BIGINT AS age, secu1, grav
    FROM road_users JOIN typed_vehicles USING (id_vehicule)
    WHERE is_two_wheeler AND catu IN (1, 2) AND grav BETWEEN 1 AND 4
)
SELECT category,
       CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 44 THEN '25-44' WHEN age BETWEEN 45 AND 64 THEN '45-64'
            WHEN age BETWEEN 65 AND 110 THEN '65-110' ELSE 'unknown' END AS age_band,
       CASE WHEN secu1 >= 0 THEN secu1 = 2 END AS helmet,
       count(*) AS riders, count(*) FILTER (grav = 2) AS killed,
       count(*) FILTER (grav = 3) AS hospitalised, (killed + hospitalised) / riders AS serious_rate
FROM people
GROUP BY category, age_band, helmet
