WITH RECURSIVE held AS (
    SELECT DISTINCT num_acc, trait
    FROM (
        SELECT num_acc, unnest(['agg=' || agg, 'atm=' || atm, 'col=' || col, 'lum=' || lum,
                                'choc=' || choc, 'manv=' || manv]) AS trait
        FROM accidents JOIN typed_vehicles USING (num_acc)
        WHERE is_two_wheeler
    )
    WHERE trait NOT LIKE '%=-%'
), subsets (num_acc, pattern, last_trait, traits) AS (
    SELECT num_acc, trait, trait, 1 FROM held
    UNION ALL
    SELECT num_acc, pattern || ',' || trait, trait, traits + 1
    FROM (SELECT * FROM subsets QUALIFY count(*) OVER (PARTITION BY pattern) >= 5)
    JOIN held USING (num_acc)
    WHERE trait > last_trait
)
SELECT pattern, traits, count(*) AS accidents,
       count(*) / (SELECT count(*) FROM accident_facts WHERE has_two_wheeler) AS support,
       count(*) FILTER (num_acc IN (SELECT num_acc FROM road_users WHERE grav IN (2, 3)))
           AS serious_accidents
FROM subsets
GROUP BY pattern, traits
HAVING count(*) >= 5 AND support >= 0.01
