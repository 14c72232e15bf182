WITH used AS (
    SELECT dep, mois FROM accident_pairs WHERE dep IS NOT NULL AND mois BETWEEN 1 AND 12
), totals AS (
    SELECT dep AS department, month, count(*) FILTER (mois = month) AS accidents,
           count(*) FILTER (mois <= month) AS running_total,
           CASE WHEN running_total > 1000 THEN 'Red Zone (Dangerous)'
                WHEN running_total > 600 THEN 'Orange Zone'
                ELSE 'Green Zone (Safe)' END AS risk_category
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month FROM used)
    GROUP BY dep, month
)
SELECT *,
       risk_category <> lag(risk_category, 1, 'Green Zone (Safe)')
           OVER (PARTITION BY department ORDER BY month) AS entered,
       (rank() OVER (PARTITION BY month ORDER BY running_total DESC))::INTEGER AS department_rank
FROM totals
