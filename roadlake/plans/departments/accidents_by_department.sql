SELECT dep AS department, count(*) AS total_accidents, avg(atm) AS avg_weather_score
FROM accident_pairs
GROUP BY ALL
