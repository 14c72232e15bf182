SELECT parts[2] AS folder_year, parts[3] AS delivery, count(*) AS files,
       max(modified_at) AS last_landed_at,
       concat_ws(',',
           CASE WHEN NOT bool_or(parts[4] = 'caracteristiques.csv') THEN 'caracteristiques.csv' END,
           CASE WHEN NOT bool_or(parts[4] = 'lieux.csv') THEN 'lieux.csv' END,
           CASE WHEN NOT bool_or(parts[4] = 'vehicules.csv') THEN 'vehicules.csv' END,
           CASE WHEN NOT bool_or(parts[4] = 'usagers.csv') THEN 'usagers.csv' END) AS missing,
       missing = '' AS complete
FROM (SELECT file_path, modified_at, string_split(file_path, '/') AS parts FROM raw_files)
WHERE regexp_full_match(file_path, 'gouv_accidents/[^/]+/[^/]+/[^/]+')
GROUP BY folder_year, delivery
