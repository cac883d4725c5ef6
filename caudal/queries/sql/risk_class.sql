-- uses: rated_analyses
SELECT id, alcaldia, es_anomalia, desviacion_consumo, riesgo FROM rated_analyses
