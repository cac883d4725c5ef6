SELECT count(*) AS total_registros, count(*) FILTER (es_anomalia) AS anomalias_totales
FROM anomalias
