SELECT previous + 1 AS first_missing, id - 1 AS last_missing, try(id - 1 - previous) AS missing_ids
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS previous FROM sensors)
WHERE previous + 1 < id
