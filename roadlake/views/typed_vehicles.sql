-- Vehicle rows, repeats included, with their category as a number.
SELECT *, coalesce(category IN (2, 30, 31, 32, 33, 34), false) AS is_two_wheeler
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(catv, ' *-?[0-9]+ *') THEN try_cast(catv AS INTEGER) END
               AS category
    FROM vehicles
)
