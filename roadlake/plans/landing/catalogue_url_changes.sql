WITH chosen AS (
    SELECT dataset, target, answer_id, fetched_at, arg_max(url, list_index) AS url
    FROM (
        SELECT dataset, answer_id, fetched_at,
               unnest(['caracteristiques.csv', 'lieux.csv', 'vehicules.csv', 'usagers.csv']) AS target
        FROM usable_answers
    ) LEFT JOIN (SELECT * FROM listed_resources WHERE is_year AND is_csv) USING (answer_id, target)
    GROUP BY ALL
)
SELECT dataset, target, answer_id, fetched_at,
       CASE WHEN previous_url IS NULL THEN 'added' WHEN url IS NULL THEN 'withdrawn' ELSE 'moved' END
           AS change,
       previous_url, url
FROM (
    SELECT *, lag(url) OVER answers AS previous_url, row_number() OVER answers AS place
    FROM chosen
    WINDOW answers AS (PARTITION BY dataset, target ORDER BY fetched_at, answer_id)
)
WHERE place > 1 AND url IS DISTINCT FROM previous_url
