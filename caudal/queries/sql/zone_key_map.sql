-- uses: source_rows
SELECT alcaldia AS raw_name, normalized, zone_key, count(*) AS row_count
FROM source_rows
WHERE alcaldia IS NOT NULL
GROUP BY ALL
