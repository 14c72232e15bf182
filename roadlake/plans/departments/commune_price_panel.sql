WITH counts AS (
    SELECT com AS commune, make_date(an, mois, 1) AS month_start, count(DISTINCT num_acc) AS accidents
    FROM accidents
    WHERE com <> '' AND an BETWEEN 1 AND 9999 AND mois BETWEEN 1 AND 12
      AND num_acc IN (SELECT num_acc FROM typed_vehicles WHERE is_two_wheeler)
    GROUP BY ALL
), served AS (
    SELECT DISTINCT if(length(cp) = 4, '0' || cp, cp) AS code, com AS commune
    FROM postal_rounds
    WHERE cp <> '' AND com <> ''
), prices AS (
    SELECT commune, date_trunc('month', snapshot_day)::DATE AS month_start,
           count(DISTINCT station_id) AS stations, avg(price) AS avg_fuel_price
    FROM station_quotes JOIN served ON code = if(length(cp) = 4, '0' || cp, cp)
    GROUP BY ALL
)
SELECT commune, month_start, coalesce(accidents, 0) AS accidents, coalesce(stations, 0) AS stations,
       avg_fuel_price
FROM counts FULL JOIN prices USING (commune, month_start)
