-- uses: zone_keys
SELECT zone_key AS alcaldia,
       count(*) AS row_count,
       count(*) FILTER (isfinite(consumo_total) IS NOT TRUE) AS missing_volumes,
       sum(consumo_total) FILTER (isfinite(consumo_total)) AS consumo_total
FROM consumo JOIN zone_keys USING (alcaldia)
WHERE zone_key IS NOT NULL
GROUP BY zone_key
