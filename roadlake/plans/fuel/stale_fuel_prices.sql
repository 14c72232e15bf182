SELECT snapshot_day, department, count(*) FILTER (age <= 7) AS fresh,
       count(*) FILTER (age > 7) AS stale, count(*) FILTER (maj IS NULL) AS undated,
       avg(price) AS avg_price, avg(price) FILTER (age <= 7) AS avg_fresh_price
FROM (SELECT *, snapshot_day - (maj AT TIME ZONE 'UTC')::DATE AS age FROM price_entries)
WHERE department IS NOT NULL
GROUP BY ALL
