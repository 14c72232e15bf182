WITH RECURSIVE traits AS (
    SELECT DISTINCT station_id, latitude, longitude, is_placed, cp,
           lower(trim(adresse, ' ')) AS address
    FROM station_days
), links (one, other) AS (
    SELECT a.station_id, b.station_id
    FROM traits a JOIN traits b USING (latitude, longitude) WHERE a.is_placed
    UNION
    SELECT a.station_id, b.station_id
    FROM traits a JOIN traits b USING (cp, address) WHERE cp <> '' AND address <> ''
), reached (station_id, member) AS (
    SELECT station_id, station_id FROM traits
    UNION
    SELECT station_id, other FROM reached JOIN links ON member = one
)
SELECT r.station_id, min(member) AS site_id, count(DISTINCT member) AS site_stations,
       min(snapshot_day) AS site_first_day, max(snapshot_day) AS site_last_day
FROM reached r JOIN fuel_stations s ON s.station_id = member
GROUP BY ALL
