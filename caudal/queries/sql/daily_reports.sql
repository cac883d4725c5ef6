-- Distinct reports per zone key and day, and those loaded more than a week after they were made.
-- uses: zone_keys
SELECT zone_key AS alcaldia,
       report_date,
       count(*) AS reports,
       count(*) FILTER (late) AS late_reports
FROM (
    SELECT zone_key,
           fecha_reporte::DATE AS report_date,
           folio,
           bool_and(fecha_carga > fecha_reporte + INTERVAL 168 HOURS) AS late
    FROM reportes JOIN zone_keys USING (alcaldia)
    WHERE zone_key IS NOT NULL AND fecha_reporte IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
