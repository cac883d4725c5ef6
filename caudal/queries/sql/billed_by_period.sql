-- Usable current readings totalled per zone key and period.
-- uses: usable_readings, zone_keys
SELECT zone_key AS alcaldia, periodo, count(*) AS meters, sum(consumo_total) AS billed_m3
FROM usable_readings JOIN zone_keys USING (alcaldia)
WHERE zone_key IS NOT NULL
GROUP BY zone_key, periodo
