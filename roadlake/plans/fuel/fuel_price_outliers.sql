WITH centred AS (
    SELECT *, least(price, 1e15)::VARCHAR::DECIMAL(30, 12) AS exact,
           median(exact) OVER (PARTITION BY snapshot_day, fuel) AS middle
    FROM station_quotes
), spread AS (
    SELECT *, abs(exact - middle) AS gap,
           median(gap) OVER (PARTITION BY snapshot_day, fuel) AS deviation
    FROM centred
)
SELECT station_id, snapshot_day, fuel, price, middle::DOUBLE AS median_price,
       deviation::DOUBLE AS median_deviation, if(exact > middle, 'high', 'low') AS direction
FROM spread
WHERE gap > 0.25 AND gap > 6 * deviation
