-- Each zone's latest analysis with its report rows, and the median of those.
-- uses: latest_analyses, zone_keys, reports_by_zone
SELECT a.*,
       coalesce(r.total_reportes, 0) AS total_reportes,
       median(coalesce(r.total_reportes, 0)) OVER () AS median_reports
FROM latest_analyses a
JOIN zone_keys USING (alcaldia)
LEFT JOIN reports_by_zone r ON r.alcaldia = zone_key
