-- The department in which most stations of a town's name stand.
SELECT lower(trim(ville, ' ')) AS town, department
FROM station_days
WHERE department IS NOT NULL
GROUP BY town, department
QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(DISTINCT station_id) DESC, department) = 1
