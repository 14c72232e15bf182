WITH RECURSIVE dense AS (
    SELECT floor(y * 500)::INTEGER AS cy, floor(x * 500)::INTEGER AS cx, count(*) AS n,
           count(*) FILTER (has_two_wheeler) AS two_wheelers
    FROM accident_facts
    WHERE is_placed
    GROUP BY ALL
    HAVING n >= 2
), reached (cy, cx, other_y, other_x) AS (
    SELECT cy, cx, cy, cx FROM dense
    UNION
    SELECT r.cy, r.cx, d.cy, d.cx
    FROM reached r
    JOIN dense d
        ON d.cy BETWEEN other_y - 1 AND other_y + 1 AND d.cx BETWEEN other_x - 1 AND other_x + 1
), named AS (
    SELECT cy, cx, min([other_y, other_x]) AS corner FROM reached GROUP BY ALL
)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(*) AS cells, sum(n)::BIGINT AS accidents,
       sum(two_wheelers)::BIGINT AS two_wheeler_accidents
FROM dense JOIN named USING (cy, cx)
GROUP BY ALL
