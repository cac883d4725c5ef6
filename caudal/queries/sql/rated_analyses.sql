-- Every stored analysis with its finite deviation and its risk class.
SELECT *,
       if(isfinite(desviacion_consumo), desviacion_consumo, NULL) AS deviation,
       CASE WHEN es_anomalia AND deviation > 0 THEN 'Alto'
            WHEN es_anomalia OR deviation > 500 THEN 'Medio'
            ELSE 'Bajo'
       END AS riesgo
FROM anomalias
