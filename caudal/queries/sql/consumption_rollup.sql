-- uses: usable_readings, zone_keys, listed_zones
SELECT CASE grouping(land_use, periodo) WHEN 0 THEN 'period' WHEN 1 THEN 'land_use' ELSE 'total' END
           AS grain,
       land_use AS vocacion_principal,
       periodo,
       count(*) AS readings,
       count(DISTINCT id_toma) AS meters,
       sum(consumo_total) AS volume_m3,
       100 * volume_m3 / (SELECT nullif(sum(consumo_total), 0) FROM usable_readings) AS share_pct
FROM (
    SELECT coalesce(vocacion_principal, 'unknown') AS land_use, periodo, id_toma, consumo_total
    FROM usable_readings
    LEFT JOIN zone_keys USING (alcaldia)
    LEFT JOIN listed_zones USING (zone_key)
)
GROUP BY ROLLUP (land_use, periodo)
HAVING count(*) > 0
