WITH checked AS (
    SELECT num_acc,
           unnest(['date', 'time', 'department', 'lighting', 'weather', 'position']) AS rule_name,
           unnest([year(accident_day) = 2023,
                   regexp_full_match(hrmn, '([01][0-9]|2[0-3]):[0-5][0-9]'),
                   regexp_full_match(dep, '[0-9][0-9]|2A|2B|97[0-9]'),
                   lum BETWEEN 1 AND 5, atm BETWEEN 1 AND 9, is_placed]) AS holds
    FROM accident_facts
)
SELECT num_acc, rule_name, (count(*) OVER (PARTITION BY num_acc))::INTEGER AS rules_broken
FROM checked
WHERE holds IS NOT TRUE
