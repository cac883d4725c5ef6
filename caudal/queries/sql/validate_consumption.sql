-- uses: zone_keys, listed_zones
SELECT id_lectura,
       alcaldia,
       CASE WHEN id_toma IS NULL THEN 'no_meter'
            WHEN periodo IS NULL THEN 'no_period'
            WHEN k.zone_key IS NULL THEN 'no_zone'
            WHEN listed.zone_key IS NULL THEN 'unknown_zone'
            WHEN isfinite(consumo_total) IS NOT TRUE THEN 'no_volume'
            WHEN consumo_total < 0 THEN 'negative_volume'
       END AS reason,
       count(*) AS copies
FROM consumo
LEFT JOIN zone_keys k USING (alcaldia)
LEFT JOIN listed_zones listed ON listed.zone_key = k.zone_key
WHERE reason IS NOT NULL
GROUP BY ALL
