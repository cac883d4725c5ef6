-- uses: daily_analyses
SELECT alcaldia,
       min(run_date) AS first_date,
       max(run_date) AS last_date,
       count(*) AS analyses,
       avg(deviation) AS mean_deviation,
       max(run_date) = any_value(final_date) AS ongoing
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY alcaldia ORDER BY run_date)
               - row_number() OVER (PARTITION BY alcaldia, riesgo ORDER BY run_date) AS streak,
           max(run_date) OVER (PARTITION BY alcaldia) AS final_date
    FROM daily_analyses
)
WHERE riesgo = 'Alto'
GROUP BY alcaldia, streak
HAVING count(*) >= 3
