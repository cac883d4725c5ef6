-- uses: latest_analyses
SELECT alcaldia, id, consumo_total, desviacion_consumo, es_anomalia, riesgo, fecha_analisis
FROM latest_analyses
