-- Every spelling with its zone key.
-- uses: normal_forms, alias_pointers
SELECT raw_name AS alcaldia, normalized, coalesce(target, normalized) AS zone_key
FROM normal_forms LEFT JOIN alias_pointers ON variante = normalized
