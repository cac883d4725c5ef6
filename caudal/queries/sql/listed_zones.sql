-- The zone keys of the list of zones, with area and land use.
-- uses: zone_keys
SELECT zone_key,
       min(vocacion_principal) AS vocacion_principal,
       max(superficie_km2) FILTER (isfinite(superficie_km2)) AS superficie_km2
FROM superficie JOIN zone_keys USING (alcaldia)
WHERE zone_key IS NOT NULL
GROUP BY 1
