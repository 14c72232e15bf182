WITH used AS (
    SELECT dep AS department, accident_day, num_acc
    FROM accident_facts
    WHERE has_two_wheeler AND dep IS NOT NULL AND year(accident_day) = 2023
), calendar AS (
    SELECT department, DATE '2023-01-01' + unnest(range(365))::INTEGER AS accident_day
    FROM (SELECT DISTINCT department FROM used)
), daily AS (
    SELECT department, accident_day, count(num_acc) AS accidents
    FROM calendar LEFT JOIN used USING (department, accident_day)
    GROUP BY ALL
)
SELECT *, avg(accidents) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
       CASE WHEN accident_day >= DATE '2023-01-29'
            THEN avg(accidents) OVER (by_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
       END AS avg_previous_28d,
       coalesce(accidents >= 3 AND accidents > 2 * avg_previous_28d, false) AS unusual
FROM daily
WINDOW by_day AS (PARTITION BY department ORDER BY accident_day)
