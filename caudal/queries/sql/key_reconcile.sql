-- uses: source_rows, listed_zones
SELECT source_name,
       coalesce(s.zone_key, '') AS zone_key,
       if(s.zone_key IS NULL, 'no_name', 'not_in_base') AS problem,
       count(*) AS row_count
FROM source_rows s ANTI JOIN listed_zones USING (zone_key)
WHERE source_name <> 'superficie'
GROUP BY ALL
UNION ALL
SELECT source_name, zone_key, 'not_in_source', 0
FROM (
    SELECT unnest(['demografico', 'consumo', 'reportes']) AS source_name, zone_key FROM listed_zones
) ANTI JOIN source_rows USING (source_name, zone_key)
