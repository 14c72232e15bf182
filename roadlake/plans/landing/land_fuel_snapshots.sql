SELECT 'gouv_fuel/' || snapshot_day AS folder, count(*) AS stations,
       count(DISTINCT station_id) AS distinct_stations,
       count(DISTINCT nullif(cp, '')) AS postal_codes,
       coalesce(sum(len([p FOR p IN prix IF p IS NOT NULL])), 0)::BIGINT AS price_elements,
       coalesce(sum(len([p FOR p IN prix IF p.valeur <> ''])), 0)::BIGINT AS filled_prices
FROM fuel_stations
GROUP BY ALL
