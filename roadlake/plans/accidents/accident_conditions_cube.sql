SELECT grouping(dep, mois, lum, atm)::INTEGER AS rolled_up,
       dep AS department, mois AS month, lum AS lighting, atm AS weather,
       count(*) AS total_accidents, count(DISTINCT num_acc) AS distinct_accidents
FROM accident_pairs
GROUP BY CUBE (dep, mois, lum, atm)
HAVING count(*) > 0
