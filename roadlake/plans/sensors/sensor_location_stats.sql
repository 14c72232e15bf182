SELECT location, count(*) AS readings, count(*) - count(value) AS missing_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       median(value::DOUBLE) AS median_value,
       list(value ORDER BY value NULLS LAST)[(count(value) * 95 + 99) // 100] AS p95_value,
       arg_max(value, id) FILTER (value IS NOT NULL) AS latest_value
FROM sensors
GROUP BY location
