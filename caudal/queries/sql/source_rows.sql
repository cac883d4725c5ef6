-- The zone of every row in the master's four sources.
-- uses: zone_keys
SELECT source_name, alcaldia, normalized, zone_key
FROM (
    SELECT 'superficie' AS source_name, alcaldia FROM superficie
    UNION ALL SELECT 'demografico', alcaldia FROM demografico
    UNION ALL SELECT 'consumo', alcaldia FROM consumo
    UNION ALL SELECT 'reportes', alcaldia FROM reportes
) LEFT JOIN zone_keys USING (alcaldia)
