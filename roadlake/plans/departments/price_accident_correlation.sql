WITH ranked AS (
    SELECT month_start, accidents, avg_fuel_price AS price, round(price, 9) AS level,
           rank() OVER (PARTITION BY month_start ORDER BY level)
               + (count(*) OVER (PARTITION BY month_start, level) - 1) / 2 AS price_rank,
           rank() OVER (PARTITION BY month_start ORDER BY accidents)
               + (count(*) OVER (PARTITION BY month_start, accidents) - 1) / 2 AS count_rank
    FROM department_months
    WHERE avg_fuel_price IS NOT NULL
), measured AS (
    SELECT month_start, corr(price, accidents) AS pearson, corr(price_rank, count_rank) AS spearman,
           regr_slope(accidents, price) AS slope, regr_intercept(accidents, price) AS intercept
    FROM ranked
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT level) > 1 AND count(DISTINCT accidents) > 1
)
SELECT *
FROM (SELECT month_start, count(*) AS departments FROM ranked GROUP BY ALL)
LEFT JOIN measured USING (month_start)
