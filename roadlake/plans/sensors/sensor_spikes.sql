SELECT id, location, value, avg(value) OVER earlier AS baseline
FROM sensors
WHERE location IS NOT NULL AND value >= 0
WINDOW earlier AS (PARTITION BY location ORDER BY id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND value::BIGINT * 20 > 3 * sum(value) OVER earlier
