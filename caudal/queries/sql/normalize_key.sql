-- uses: zone_keys
SELECT DISTINCT alcaldia, normalized FROM consumo LEFT JOIN zone_keys USING (alcaldia)
