-- Two-wheeler accidents and quotes per department and month.
SELECT department, month_start, coalesce(accidents, 0) AS accidents,
       coalesce(stations, 0) AS stations, avg_fuel_price
FROM (
    SELECT dep AS department, make_date(an, mois, 1) AS month_start, count(*) AS accidents
    FROM accident_facts
    WHERE has_two_wheeler AND dep IS NOT NULL AND an BETWEEN 1 AND 9999 AND mois BETWEEN 1 AND 12
    GROUP BY ALL
) FULL JOIN (
    SELECT department, date_trunc('month', snapshot_day)::DATE AS month_start,
           count(DISTINCT station_id) AS stations, avg(price) AS avg_fuel_price
    FROM station_quotes
    WHERE department IS NOT NULL
    GROUP BY ALL
) USING (department, month_start)
