-- The lowest price per station, day and fuel.
SELECT * EXCLUDE (maj, price), min(price) AS price
FROM price_entries
WHERE fuel IS NOT NULL
GROUP BY ALL
