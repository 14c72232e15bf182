WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, fuel ORDER BY snapshot_day)
              - row_number() OVER (PARTITION BY station_id, fuel, price ORDER BY snapshot_day) AS run
    FROM station_quotes
)
SELECT station_id, fuel, min(snapshot_day) AS valid_from,
       lead(valid_from) OVER (PARTITION BY station_id, fuel ORDER BY valid_from) AS valid_to,
       price, count(*) AS quotes, valid_to IS NULL AS is_current
FROM runs
GROUP BY station_id, fuel, price, run
