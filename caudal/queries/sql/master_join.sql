-- uses: listed_zones, clean_demographics, consumption_by_zone, reports_by_zone
SELECT alcaldia, vocacion_principal, superficie_km2, poblacion, consumo_total, total_reportes
FROM (SELECT zone_key AS alcaldia, * FROM listed_zones)
LEFT JOIN (SELECT alcaldia, max(poblacion) AS poblacion FROM clean_demographics GROUP BY 1)
    USING (alcaldia)
LEFT JOIN consumption_by_zone USING (alcaldia)
LEFT JOIN reports_by_zone USING (alcaldia)
