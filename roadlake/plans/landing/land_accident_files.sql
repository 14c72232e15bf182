WITH wanted AS (
    SELECT dataset, answer_id,
           unnest(['caracteristiques.csv', 'lieux.csv', 'vehicules.csv', 'usagers.csv']) AS target
    FROM (
        SELECT dataset, last(answer_id ORDER BY fetched_at, answer_id) AS answer_id
        FROM usable_answers
        GROUP BY dataset
    )
)
SELECT dataset, target, count(url) AS matches, arg_max(url, list_index) AS url,
       dataset || '/2023/' || target AS landing_path,
       bool_and(count(url) > 0) OVER (PARTITION BY dataset) AS complete
FROM wanted
LEFT JOIN (SELECT * FROM listed_resources WHERE is_year AND is_csv) USING (answer_id, target)
GROUP BY dataset, target
