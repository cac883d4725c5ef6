-- uses: zone_keys
SELECT zone_key AS alcaldia, d.* EXCLUDE (alcaldia)
FROM demografico d LEFT JOIN zone_keys USING (alcaldia)
