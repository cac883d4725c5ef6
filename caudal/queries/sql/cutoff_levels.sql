-- Each reservoir's last usable reading of March and April in each year.
-- uses: usable_levels
SELECT *, year(ts)::INT AS cutoff_year
FROM usable_levels
WHERE month(ts) IN (3, 4)
QUALIFY row_number() OVER (PARTITION BY reservoir_id, cutoff_year ORDER BY ts DESC, id DESC) = 1
