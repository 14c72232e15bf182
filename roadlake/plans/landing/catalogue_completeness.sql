WITH counted AS (
    SELECT answer_id, http_status, count(target) AS hits, count(DISTINCT target) AS targets,
           coalesce(string_agg(target), '') AS found
    FROM catalogue_answers
    LEFT JOIN (SELECT * FROM listed_resources WHERE is_year AND is_csv) USING (answer_id)
    GROUP BY ALL
)
SELECT answer_id,
       CASE
           WHEN http_status <> 200 THEN 'http_error'
           WHEN answer_id NOT IN (SELECT answer_id FROM usable_answers) THEN 'malformed'
           WHEN targets = 4 THEN 'complete'
           WHEN hits >= 4 THEN 'masked'
           ELSE 'incomplete'
       END AS status,
       hits, targets,
       coalesce(array_to_string(
           [word FOR word IN ['carac', 'lieu', 'veh', 'usager'] IF NOT contains(found, word)], ','
       ), '') AS missing
FROM counted
