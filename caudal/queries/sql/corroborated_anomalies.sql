-- uses: reported_zones
SELECT alcaldia, id, desviacion_consumo, total_reportes, median_reports
FROM reported_zones
WHERE es_anomalia AND total_reportes > median_reports
