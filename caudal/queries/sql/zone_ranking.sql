-- uses: latest_analyses
SELECT alcaldia,
       riesgo,
       deviation AS desviacion_consumo,
       row_number() OVER (
           ORDER BY riesgo <> 'Alto', riesgo <> 'Medio', deviation DESC NULLS LAST, alcaldia
       ) AS ranking
FROM latest_analyses
