SELECT dep AS department,
       (row_number() OVER (PARTITION BY dep ORDER BY count(*) DESC, com))::INTEGER AS commune_rank,
       com AS commune, count(*) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY dep) AS department_share
FROM accident_facts
WHERE has_two_wheeler AND dep IS NOT NULL AND com IS NOT NULL
GROUP BY dep, com
QUALIFY commune_rank <= 5
