-- uses: daily_analyses, current_reports, zone_keys
SELECT riesgo,
       count(DISTINCT id) AS analyses,
       count(DISTINCT id) FILTER (folio IS NOT NULL) AS with_reports,
       count(folio) AS reports,
       reports / analyses AS reports_per_analysis
FROM (SELECT * FROM daily_analyses JOIN zone_keys USING (alcaldia)) a
LEFT JOIN (SELECT * FROM current_reports JOIN zone_keys USING (alcaldia)) r
    ON r.zone_key = a.zone_key
    AND fecha_reporte > fecha_analisis AND fecha_reporte <= fecha_analisis + INTERVAL 60 DAYS
GROUP BY riesgo
