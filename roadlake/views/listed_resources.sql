-- Every resource of the usable answers, classified.
SELECT answer_id, list_index,
       lower(coalesce(item ->> '$.title', '')) AS title,
       coalesce(item ->> '$.url', '') AS url,
       lower(coalesce(item ->> '$.format', '')) AS file_format,
       title LIKE '%2023%' OR url LIKE '%2023%' AS is_year,
       file_format LIKE '%csv%' OR url LIKE '%.csv' AS is_csv,
       CASE
           WHEN title LIKE '%carac%' OR url LIKE '%carac%' THEN 'caracteristiques.csv'
           WHEN title LIKE '%lieu%' OR url LIKE '%lieu%' THEN 'lieux.csv'
           WHEN title LIKE '%veh%' OR url LIKE '%veh%' THEN 'vehicules.csv'
           WHEN title LIKE '%usager%' OR url LIKE '%usager%' THEN 'usagers.csv'
       END AS target
FROM (
    SELECT answer_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS list_index
    FROM (SELECT answer_id, json_extract(document, '$.resources[*]') AS items FROM usable_answers)
)
