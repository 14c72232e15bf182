-- One row per listed price above zero.
SELECT * EXCLUDE (entry), entry.nom AS fuel, entry.maj AS maj,
       try_cast(entry.valeur AS DOUBLE) AS price
FROM (SELECT * EXCLUDE (prix), unnest(prix) AS entry FROM station_days)
WHERE regexp_full_match(entry.valeur, '[0-9]+(\.[0-9]+)?') AND try_cast(entry.valeur AS DOUBLE) > 0
