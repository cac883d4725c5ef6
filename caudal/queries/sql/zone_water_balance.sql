-- uses: deliveries, billed_by_period, zone_keys
SELECT alcaldia,
       periodo,
       supplied_m3,
       billed_m3,
       supplied_m3 - billed_m3 AS unaccounted_m3,
       100 * unaccounted_m3 / nullif(supplied_m3, 0) AS unaccounted_pct
FROM (
    SELECT zone_key AS alcaldia, periodo, sum(volumen_m3) AS supplied_m3
    FROM deliveries JOIN zone_keys USING (alcaldia)
    WHERE zone_key IS NOT NULL AND periodo IS NOT NULL
    GROUP BY zone_key, periodo
) FULL JOIN billed_by_period USING (alcaldia, periodo)
