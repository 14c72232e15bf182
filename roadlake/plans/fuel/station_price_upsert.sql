SELECT station_id, fuel, first(price ORDER BY maj DESC, snapshot_day DESC, price) AS price,
       max(maj) AS updated_at, min(snapshot_day) AS first_seen, max(snapshot_day) AS last_seen
FROM price_entries
WHERE fuel IS NOT NULL AND maj IS NOT NULL
GROUP BY station_id, fuel
