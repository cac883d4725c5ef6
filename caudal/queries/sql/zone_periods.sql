-- Each master zone's billed volume per period, with the inputs of the regression.
-- uses: build_master, usable_readings, zone_keys
SELECT m.alcaldia, periodo, poblacion, densidad_poblacional, sum(r.consumo_total) AS consumo_total
FROM usable_readings r
JOIN zone_keys USING (alcaldia)
JOIN build_master m ON m.alcaldia = zone_key
GROUP BY ALL
