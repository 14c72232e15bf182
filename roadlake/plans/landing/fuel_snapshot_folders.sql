WITH folders AS (
    SELECT folder, count(*) AS files, count(*) FILTER (coalesce(xml_text, '') = '') AS empty_files,
           coalesce(sum(length(xml_text)), 0)::BIGINT AS total_chars,
           max(landed_at) AS last_landed_at,
           regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS dated
    FROM fuel_files
    GROUP BY folder
)
SELECT *, folder IS NOT DISTINCT FROM (SELECT max(folder) FROM folders WHERE dated) AS is_latest,
       (SELECT max(o.folder) FROM folders o WHERE o.dated AND f.dated AND o.folder < f.folder)
           AS previous_folder
FROM folders f
