WITH means AS (
    SELECT department, snapshot_day AS price_day, avg(price) AS avg_fuel_price
    FROM station_quotes
    GROUP BY ALL
)
SELECT num_acc, dep AS department, accident_day, price_day, avg_fuel_price
FROM accident_facts
LEFT JOIN means ON means.department = dep AND price_day BETWEEN accident_day - 14 AND accident_day
WHERE has_two_wheeler
QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY price_day DESC) = 1
