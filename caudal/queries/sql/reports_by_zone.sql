-- uses: zone_keys, normal_forms
SELECT zone_key AS alcaldia,
       count(*) AS total_reportes,
       count(DISTINCT folio) AS folios,
       count(DISTINCT folio) FILTER (kind.normalized = 'FUGA') AS leak_folios
FROM reportes
JOIN zone_keys USING (alcaldia)
LEFT JOIN normal_forms kind ON kind.raw_name = tipo_falla
WHERE zone_key IS NOT NULL
GROUP BY zone_key
