WITH lines AS (
    SELECT dep, an, 1 AS accidents, NULL AS two_wheelers, NULL AS inhabitants
    FROM (SELECT DISTINCT num_acc, dep, an FROM accidents)
    WHERE num_acc IN (SELECT num_acc FROM typed_vehicles WHERE is_two_wheeler)
    UNION ALL
    SELECT dep, an, 0, two_wheelers, inhabitants FROM (SELECT DISTINCT * FROM district_counts)
), sums AS (
    SELECT regexp_replace(upper(trim(dep, ' ')), '^([0-9])$', '0\1') AS department, an AS year,
           sum(accidents)::BIGINT AS accidents,
           (sum(two_wheelers) FILTER (two_wheelers >= 0))::BIGINT AS registered_two_wheelers,
           (sum(inhabitants) FILTER (inhabitants >= 0))::BIGINT AS inhabitants
    FROM lines
    WHERE an IS NOT NULL AND trim(dep, ' ') <> ''
    GROUP BY ALL
)
SELECT *,
       1000 * accidents / nullif(registered_two_wheelers, 0) AS per_1000_two_wheelers,
       100000 * accidents / nullif(inhabitants, 0) AS per_100000_inhabitants
FROM sums
