-- One row per accident, with its date, its position and whether it has a two-wheeler.
SELECT *, coalesce(abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0), false) AS is_placed
FROM (
    SELECT *,
           num_acc IN (SELECT num_acc FROM typed_vehicles WHERE is_two_wheeler) AS has_two_wheeler,
           CASE WHEN an BETWEEN 1 AND 9999 THEN try(make_date(an, mois, jour)) END AS accident_day,
           CASE WHEN regexp_full_match(lat, ' *-?[0-9]+([.,][0-9]+)? *')
                THEN try_cast(replace(lat, ',', '.') AS DECIMAL(24, 20)) END AS y,
           CASE WHEN regexp_full_match(lon, ' *-?[0-9]+([.,][0-9]+)? *')
                THEN try_cast(replace(lon, ',', '.') AS DECIMAL(24, 20)) END AS x
    FROM (SELECT DISTINCT * FROM accidents)
)
