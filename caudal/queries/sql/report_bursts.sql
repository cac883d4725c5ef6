-- Runs of three or more reports in a zone, each within 24 hours of the one before.
-- uses: zone_keys
WITH events AS (
    SELECT DISTINCT zone_key, folio, fecha_reporte
    FROM reportes JOIN zone_keys USING (alcaldia)
    WHERE zone_key IS NOT NULL AND fecha_reporte IS NOT NULL
), marked AS (
    SELECT *,
           fecha_reporte - lag(fecha_reporte) OVER (PARTITION BY zone_key ORDER BY fecha_reporte)
               > INTERVAL 24 HOURS AS starts_anew
    FROM events
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_anew)
               OVER (PARTITION BY zone_key ORDER BY fecha_reporte) AS burst
    FROM marked
)
SELECT zone_key AS alcaldia,
       min(fecha_reporte) AS first_report,
       max(fecha_reporte) AS last_report,
       count(*) AS reports
FROM numbered
GROUP BY zone_key, burst
HAVING count(*) >= 3
