WITH posts AS (
    SELECT dep AS department, upper(trim(voie, ' ')) AS road, pr, num_acc
    FROM road_places JOIN accident_facts USING (num_acc)
    WHERE has_two_wheeler AND dep IS NOT NULL AND pr >= 0 AND road <> ''
)
SELECT department, road, s.pr AS start_pr,
       count(DISTINCT p.num_acc) FILTER (p.pr - s.pr BETWEEN 0 AND 2) AS stretch_accidents,
       count(DISTINCT p.num_acc) AS road_accidents
FROM (SELECT DISTINCT department, road, pr FROM posts) s
JOIN posts p USING (department, road)
GROUP BY department, road, s.pr
QUALIFY row_number() OVER (PARTITION BY department, road ORDER BY stretch_accidents DESC, s.pr) = 1
