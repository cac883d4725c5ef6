-- uses: reported_zones
SELECT count(*) AS zones,
       any_value(z.median_reports) AS median_reports,
       count(*) FILTER (es_anomalia) AS anomalies,
       count(*) FILTER (es_anomalia AND total_reportes > z.median_reports) AS corroborated,
       coalesce(100 * corroborated / nullif(anomalies, 0), 0) AS confidence_pct,
       printf('%.2f%%', confidence_pct) AS confidence_text
FROM reported_zones z
