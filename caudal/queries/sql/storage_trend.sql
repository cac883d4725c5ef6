-- uses: cutoff_levels
SELECT *, row_number() OVER (ORDER BY level_pct, cutoff_year) = 1 AS is_critical
FROM (
    SELECT cutoff_year,
           count(*) AS reservoirs,
           sum(c.stored_m3) AS stored_m3,
           sum(c.capacity_m3) AS capacity_m3,
           100 * sum(c.stored_m3) / sum(c.capacity_m3) AS level_pct
    FROM cutoff_levels c
    GROUP BY cutoff_year
)
