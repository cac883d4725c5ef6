-- uses: daily_analyses
SELECT run_date,
       count(*) AS zones,
       count(*) FILTER (es_anomalia) AS anomalies,
       count(*) FILTER (riesgo = 'Alto') AS alto,
       count(*) FILTER (riesgo = 'Medio') AS medio,
       count(*) FILTER (riesgo = 'Bajo') AS bajo,
       coalesce(sum(deviation) FILTER (deviation > 0), 0) AS m3_exceso,
       alto - lag(alto) OVER (ORDER BY run_date) AS alto_change
FROM daily_analyses
GROUP BY run_date
