WITH slots AS (
    SELECT (range // 24 + 1)::INTEGER AS day_of_week, (range % 24)::INTEGER AS hour_of_day
    FROM range(168)
), timed AS (
    SELECT num_acc, has_two_wheeler, isodow(accident_day) AS day_of_week,
           try_cast(hrmn[:2] AS INTEGER) AS hour_of_day
    FROM accident_facts
    WHERE regexp_full_match(hrmn, '([01][0-9]|2[0-3]):?[0-5][0-9]')
)
SELECT day_of_week, hour_of_day, count(num_acc) AS accidents,
       count(*) FILTER (has_two_wheeler) AS two_wheeler_accidents,
       avg(has_two_wheeler::INTEGER) AS two_wheeler_share
FROM slots LEFT JOIN timed USING (day_of_week, hour_of_day)
GROUP BY ALL
