SELECT dep AS department, count(*) AS accidents,
       count(*) FILTER (has_two_wheeler) AS two_wheeler_accidents,
       sum((SELECT count(DISTINCT id_vehicule) FROM typed_vehicles v
            WHERE v.num_acc = a.num_acc AND is_two_wheeler))::BIGINT AS two_wheelers,
       avg(has_two_wheeler::INTEGER) AS two_wheeler_share,
       avg(atm) FILTER (has_two_wheeler AND atm BETWEEN 1 AND 9) AS avg_known_weather
FROM accident_facts a
GROUP BY dep
