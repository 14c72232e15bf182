-- One row per station and snapshot day.
SELECT DISTINCT *,
       CASE WHEN length(cp) >= 2 THEN cp[:2] END AS department,
       coalesce(isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
                AND (latitude <> 0 OR longitude <> 0), false) AS is_placed,
       snapshot_day = (SELECT max(snapshot_day) FROM fuel_stations) AS is_latest
FROM fuel_stations
