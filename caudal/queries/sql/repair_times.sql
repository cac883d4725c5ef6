-- uses: current_reports, zone_keys
SELECT zone_key AS alcaldia,
       count(*) AS reports,
       count(*) FILTER (fecha_atencion IS NULL) AS open_reports,
       count(taken) AS repairs,
       avg(epoch(taken) / 3600) AS mean_hours,
       100 * avg((taken <= INTERVAL 72 HOURS)::INT) AS on_time_pct
FROM (
    SELECT *, if(fecha_atencion >= fecha_reporte, fecha_atencion - fecha_reporte, NULL) AS taken
    FROM current_reports JOIN zone_keys USING (alcaldia)
)
WHERE zone_key IS NOT NULL
GROUP BY zone_key
