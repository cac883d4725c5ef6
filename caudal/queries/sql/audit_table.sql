-- uses: rated_analyses
SELECT id,
       upper(alcaldia) AS alcaldia,
       if(isfinite(consumo_total), round_even(consumo_total, 1), NULL) AS consumo_real,
       round_even(deviation, 2) AS desviacion,
       coalesce(deviation > 0, false) AS exceso,
       riesgo
FROM rated_analyses
