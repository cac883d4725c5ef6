-- uses: source_rows, listed_zones
SELECT unmatched_key,
       row_count,
       count(zone_key) AS candidates,
       first(zone_key ORDER BY levenshtein(unmatched_key, zone_key), zone_key) AS suggestion,
       min(levenshtein(unmatched_key, zone_key))::INT AS distance
FROM (
    SELECT zone_key AS unmatched_key, count(*) AS row_count
    FROM source_rows ANTI JOIN listed_zones USING (zone_key)
    WHERE zone_key IS NOT NULL
    GROUP BY 1
) LEFT JOIN listed_zones
    ON levenshtein(unmatched_key, zone_key) = 1
    OR starts_with(unmatched_key, zone_key || ' ') OR ends_with(unmatched_key, ' ' || zone_key)
    OR starts_with(zone_key, unmatched_key || ' ') OR ends_with(zone_key, ' ' || unmatched_key)
GROUP BY 1, 2
